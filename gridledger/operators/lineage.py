"""Track station lineage across renames, splits and mergers.

Spelling variants are grouped first, so a typo is not treated as a station closing or opening. An *event* then links
stations that disappear from a zone's reports to others that appear soon after: one-to-one, one-to-many or many-to-one.
Five signals vote on each event: capacity, output, area, the first word of the name, and the time gap. Unrelated nearby
stations can match on some of these by chance, so an event needs at least three more votes for than against.

Daily observations are by far the largest input. They are shuffled as arrays keyed by name, or with a numeric ID in
place of the name, and use shuffle hash joins to avoid a sort.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.text import (
    SPACE,
    ascii_lower,
    normalize_for_matching,
    stripped,
)
from gridledger.operators.graphs import connected_components
from gridledger.operators.groups import pack_max_values
from gridledger.operators.history import filter_valid_keys
from gridledger.operators.keys import first_per_key, union_by_name
from gridledger.operators.spellings import group_spelling_variants
from gridledger.sources.storage import ScratchTables, materialize, scratch_tables

# Two values match if the ratio of the smaller to the larger is at least this threshold.
MATCH_THRESHOLDS = {"capacity": 0.98, "output": 0.75}
# A successor must appear within MAX_GAP of the zone's reporting days; within PROMPT_GAP is a positive signal.
MAX_GAP, PROMPT_GAP = 35, 7
MAX_PARTS = 4
# A date with fewer than two others within this many days is treated as a typo, such as swapped day and month.
STRAY_DAYS = 7
# Exploded arrays use far more memory than Spark estimates from their shuffle size.
DAYS_PER_TASK = 400_000

_NAME_KEY = ["grid_id", "name"]
_STATION_KEY = ["grid_id", "station"]
_ZONE_KEY = ["grid_id", "folder_id"]


def build_station_lineage(
    observations: DataFrame, descriptions: DataFrame, files: DataFrame
) -> DataFrame:
    """Map every observed name to its ``lineage``: the minimum name among all stations connected to it by events.

    ``observations`` has a ``name`` with its ``energy_kwh`` per file and ``report_date``. ``descriptions`` has a
    ``name`` with its ``area`` and ``installed_capacity``. A station's first name gets one row per ``predecessor``, with
    the ``relation`` (``renamed``, ``split`` or ``merged``), the change date and a ``score`` of at most 1, or one row
    with nulls in those columns if it has none. Later spellings are marked as ``respelled`` from that first name.
    """
    with scratch_tables(files.sparkSession) as scratch:
        series = pack_max_values(
            filter_valid_keys(observations, "name"),
            _NAME_KEY,
            "report_date",
            ["energy_kwh", "file_id"],
        )
        attribute_counts = descriptions.groupBy(
            *_NAME_KEY, "area", "installed_capacity"
        ).count()
        series, attribute_counts = scratch.store_all(series, attribute_counts)
        spelling_groups = group_spelling_variants(series.select(*_NAME_KEY).distinct())
        names = scratch.store(
            spelling_groups.selectExpr(*_NAME_KEY, "group_name AS station")
        )
        lifespans = _assign_zones(
            scratch.store(_summarize_station_lifespans(series, names)), files, scratch
        )
        stations = scratch.store(
            lifespans.join(
                _get_station_attributes(attribute_counts.join(names, _NAME_KEY)),
                _STATION_KEY,
                "left",
            )
        )
        links = scratch.store(
            _build_predecessor_links(
                _select_best_events(_find_candidate_events(stations, scratch), scratch)
            )
        )
        edges = links.selectExpr("grid_id", "station AS node", "other")
        lineages = connected_components(edges, ["grid_id"]).withColumnRenamed(
            "node", "station"
        )

        def when_first_name(column: str, otherwise: Column | None = None) -> Column:
            return (
                F.when(F.col("name") == F.col("first_name"), F.col(column))
                .otherwise(otherwise)
                .alias(column)
            )

        with_lineage = names.join(stations, _STATION_KEY).join(
            lineages, _STATION_KEY, "left"
        )
        return materialize(
            with_lineage.join(links, [*_STATION_KEY, "name"], "left").select(
                "grid_id",
                "name",
                F.coalesce("component", "station").alias("lineage"),
                "first_day",
                "last_day",
                when_first_name("predecessor", F.col("first_name")),
                when_first_name("relation", F.lit("respelled")),
                "changed_on",
                "score",
            )
        )


def _summarize_station_lifespans(series: DataFrame, names: DataFrame) -> DataFrame:
    """Aggregate each station's median positive output, first and last name and date, and daily source ``reports``.

    ``station_id`` is non-deterministic and is only stable once the result is materialized.
    """
    observation_count = series.agg(
        F.zeroifnull(F.sum(F.size("lists.report_date")))
    ).first()[0]
    num_partitions = max(
        observation_count // DAYS_PER_TASK,
        series.sparkSession.sparkContext.defaultParallelism,
    )
    series = series.join(names.hint("shuffle_hash"), _NAME_KEY).repartition(
        num_partitions, *_STATION_KEY
    )
    daily = series.selectExpr(*_STATION_KEY, "name", "inline(arrays_zip(lists.*))")
    daily = daily.groupBy(*_STATION_KEY, "name", "report_date").agg(
        F.max("energy_kwh").alias("energy_kwh"), F.max("file_id").alias("file_id")
    )
    date_window = (
        Window.partitionBy(*_STATION_KEY)
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-STRAY_DAYS, STRAY_DAYS)
    )
    is_outlier = F.col("is_stray")
    first = F.min(F.struct(is_outlier, "report_date", "name"))
    last = F.max(F.struct(~is_outlier, "report_date", "name"))
    lifespans = (
        daily.withColumn("is_stray", F.count("*").over(date_window) < 3)
        .groupBy(*_STATION_KEY)
        .agg(
            F.median(F.when(F.col("energy_kwh") > 0, F.col("energy_kwh"))).alias(
                "output"
            ),
            first["name"].alias("first_name"),
            first["report_date"].alias("first_day"),
            last["name"].alias("last_name"),
            last["report_date"].alias("last_day"),
            F.collect_list(F.struct("file_id", "report_date")).alias("reports"),
        )
    )
    return lifespans.withColumn("station_id", F.monotonically_increasing_id())


def _assign_zones(
    lifespans: DataFrame, files: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Add each station's zone (its most frequent folder) and first and last reporting-day indexes (``*_turn``)."""
    folders = (
        files.select("file_id", "folder_id")
        .filter("folder_id IS NOT NULL")
        .hint("shuffle_hash")
    )
    reports = lifespans.select("grid_id", "station_id", F.inline("reports")).join(
        folders, "file_id"
    )
    by_station = [*_ZONE_KEY, "station_id"]
    by_day = [*_ZONE_KEY, "report_date"]
    counts = scratch.store(
        reports.groupingSets([by_station, by_day], *by_station, "report_date").count()
    )
    primary_zones = first_per_key(
        counts.filter("station_id IS NOT NULL"),
        ["station_id"],
        F.desc("count"),
        "folder_id",
    )
    lifespans = lifespans.join(
        primary_zones.select("station_id", "folder_id"), "station_id", "left"
    ).drop("station_id", "reports")
    calendars = counts.groupBy(*_ZONE_KEY).agg(
        F.sort_array(F.collect_list("report_date")).alias("calendar")
    )
    day_indexes = {
        f"{bound}_turn": F.expr(
            f"int(nullif(array_position(calendar, {bound}_day), 0))"
        )
        for bound in ("first", "last")
    }
    return (
        lifespans.join(calendars, _ZONE_KEY, "left")
        .withColumns(day_indexes)
        .drop("calendar")
    )


def _get_station_attributes(attribute_counts: DataFrame) -> DataFrame:
    """Return each station's area and capacity, each from the most frequent description with a valid value."""
    attributes = {
        "area": F.col("area"),
        "capacity": F.when(
            F.col("installed_capacity") > 0, F.col("installed_capacity")
        ),
    }
    most_frequent = [
        F.max_by(value, F.when(value.isNotNull(), F.struct("count", value))).alias(name)
        for name, value in attributes.items()
    ]
    return attribute_counts.groupBy(*_STATION_KEY).agg(*most_frequent)


def _find_candidate_events(stations: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the events that meet the vote threshold, as ``olds`` and ``news`` arrays with a ``score``.

    Joins are blocked by zone and reporting period. One day's stations fit on one sheet, which bounds the join size.
    """

    def build_station_struct(bound: str) -> Column:
        name = F.col(f"{bound}_name")
        site = F.split(ascii_lower(stripped(name)), SPACE, 2)[0].alias("site")
        time_cols = [F.col(f"{bound}_{unit}").alias(unit) for unit in ("day", "turn")]
        return F.struct(
            "station", name.alias("name"), site, "area", *MATCH_THRESHOLDS, *time_cols
        )

    successor_periods = F.expr(
        f"explode(sequence((last_turn + 1) div {MAX_GAP}, last_turn div {MAX_GAP} + 1)) AS period"
    )
    predecessors = stations.select(
        *_ZONE_KEY, successor_periods, build_station_struct("last").alias("old")
    )
    successors = stations.select(
        *_ZONE_KEY,
        F.expr(f"first_turn div {MAX_GAP} AS period"),
        build_station_struct("first").alias("new"),
    )
    pairs = predecessors.join(successors, [*_ZONE_KEY, "period"]).filter(
        f"new.turn - old.turn BETWEEN 1 AND {MAX_GAP}"
    )
    pairs = scratch.store(pairs.select("grid_id", "old", "new"))
    events = union_by_name(
        pairs.selectExpr("grid_id", "array(old) AS olds", "array(new) AS news"),
        _find_capacity_matches(pairs, "old", "new"),
        _find_capacity_matches(pairs, "new", "old"),
    )

    def compute_similarity(metric: str) -> Column:
        before, after = (
            F.expr(f"aggregate({side}.{metric}, 0D, (a, b) -> a + b)")
            for side in ("olds", "news")
        )
        return F.when(before < after, before / after).otherwise(after / before)

    signals = [
        *[
            compute_similarity(metric) >= threshold
            for metric, threshold in MATCH_THRESHOLDS.items()
        ],
        F.arrays_overlap("olds.area", "news.area"),
        F.arrays_overlap("olds.site", "news.site"),
        F.array_min("news.turn") - F.array_max("olds.turn") <= PROMPT_GAP,
    ]
    votes_for, votes_against = (
        sum(signal.eqNullSafe(vote).cast("int") for signal in signals)
        for vote in (True, False)
    )
    score = (votes_for + F.zeroifnull(compute_similarity("output"))) / (
        len(signals) + 1
    )
    return events.filter(votes_for - votes_against >= 3).withColumn("score", score)


def _find_capacity_matches(
    pairs: DataFrame, whole_col: str, part_col: str
) -> DataFrame:
    """For each station, find combinations of other stations in its area whose total capacity matches its own."""
    candidates = pairs.filter(
        f"{part_col}.capacity < {whole_col}.capacity AND coalesce(old.area = new.area, true)"
    )
    candidates = candidates.selectExpr(
        "grid_id",
        f"{whole_col}.station AS station",
        f"{whole_col} AS whole",
        f"{part_col} AS part",
    )
    combinations = [
        candidates.selectExpr(
            *_STATION_KEY, "whole", "array(part) AS parts", "part.capacity AS capacity"
        )
    ]
    while len(combinations) < MAX_PARTS:
        extended = (
            combinations[-1]
            .join(candidates.drop("whole"), _STATION_KEY)
            .filter("part.station > element_at(parts, -1).station")
        )
        extended = extended.withColumn("parts", F.expr("parts || array(part)"))
        extended = extended.withColumn("capacity", F.expr("capacity + part.capacity"))
        combinations.append(
            extended.filter(
                f"capacity * {MATCH_THRESHOLDS['capacity']} <= whole.capacity"
            ).drop("part")
        )
    matches = union_by_name(*combinations[1:]).filter(
        f"capacity >= {MATCH_THRESHOLDS['capacity']} * whole.capacity"
    )
    return matches.selectExpr(
        "grid_id", f"array(whole) AS {whole_col}s", f"parts AS {part_col}s"
    )


def _select_best_events(events: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Greedily select events that rank first for all their stations, using each station at most once per side."""
    endpoints = F.expr(
        "transform(olds.station, name -> '<' || name) || transform(news.station, name -> '>' || name)"
    )
    event_key = ["grid_id", "ends"]
    events = scratch.store(events.withColumn("ends", endpoints))
    selected = events.limit(0)
    while not events.isEmpty():
        event_endpoints = events.select(
            *event_key, "score", F.explode("ends").alias("end")
        )
        top_rank_counts = (
            first_per_key(event_endpoints, ["grid_id", "end"], F.desc("score"), "ends")
            .groupBy(event_key)
            .count()
        )
        best_events = scratch.store(
            events.join(
                top_rank_counts.filter("count = size(ends)"), event_key, "left_semi"
            )
        )
        resolved = event_endpoints.join(
            best_events.select("grid_id", F.explode("ends").alias("end")),
            ["grid_id", "end"],
        )
        events = scratch.store(events.join(resolved, event_key, "left_anti"))
        selected = selected.unionByName(best_events)
    return selected


def _build_predecessor_links(events: DataFrame) -> DataFrame:
    """Return one row per successor and predecessor. Typos in names too short to group are marked ``respelled``."""
    old_name = F.lower(normalize_for_matching("old.name"))
    new_name = F.lower(normalize_for_matching("new.name"))
    numbers = [
        F.regexp_extract_all(name, F.lit(r"\d+"), 0) for name in (old_name, new_name)
    ]
    is_renumbered = (F.size(numbers[0]) == F.size(numbers[1])) & (
        numbers[0] != numbers[1]
    )
    relation = (
        F.when(F.size("news") > 1, "split")
        .when(F.size("olds") > 1, "merged")
        .when((F.levenshtein(old_name, new_name, 2) >= 0) & ~is_renumbered, "respelled")
        .otherwise("renamed")
    )
    return (
        events.withColumn("old", F.explode("olds"))
        .withColumn("new", F.explode("news"))
        .select(
            "grid_id",
            "new.station",
            "new.name",
            F.col("old.station").alias("other"),
            F.col("old.name").alias("predecessor"),
            relation.alias("relation"),
            F.col("new.day").alias("changed_on"),
            "score",
        )
    )
