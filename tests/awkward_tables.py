"""Small synthetic input tables with many edge cases: ties, nulls, duplicates and unusual spellings."""

from itertools import product
from pathlib import Path
from random import Random

from tests import reports
from tests.support import day, moment, write_table_part

GRID_ID_BY_FOLDER = {1: 1, 2: 1, 3: 2, 4: -5}
AREAS = [
    "North",
    "north",
    "North ",
    "",
    "Émile",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "SubTOTAL",
    None,
]
PLANTS = [
    "Alder Works No.1",
    "Alder Works No.2",
    "alder  works no.1",
    "Aldor Works No.1",
    "Aldor Work No.1",
    "Aldor Work No.",
    "Ash",
    "Asp",
    "Ash\xa0",
    "",
    " ",
    'Birch, "B" \\',
    "Кедр Station",
    "Кеда Station",
    "Teetotal",
    "701",
    None,
]
FUELS = ["Gas", " GAS", "Coal", "Solar", "0", "", "Peat", "NA", None]
PRODUCERS = ["A", "a,\r\nb", "", None]
MEASURE_VALUES = [0.0, 0.0, 10.0, 10.0, 12.5, 40.0, 100.0, 1000.0, -3.0, None]
CELL_MEASURE_VALUES = [
    0,
    10,
    10,
    12.5,
    40,
    100,
    -3,
    " 7 ",
    "1e2",
    "1e999",
    "-",
    "1,250",
    None,
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write every input table in random row order, split across two part files."""
    rng = Random(seed)
    files = _files(rng)
    tables = {
        "report_folders": _folders(rng),
        "report_files": files,
        "name_overrides": _generate_overrides(rng, files[:60]),
        "workbooks": _generate_workbooks(rng, files[50:90]),
        "sheet_cells": _generate_cells(rng, files[:70]),
        "listing_pages": _generate_listing_pages(rng),
        "known_stations": _generate_stations(rng),
        "area_history": _generate_history(
            rng, AREAS, measures=2, days=[*range(-3, 40), *range(361, 375)]
        ),
        "plant_history": _generate_history(
            rng, PLANTS, measures=6, days=list(range(-3, 12))
        ),
        "fuel_rates": [
            ("gas", "m3", 0.25),
            ("coal", None, 0.5),
            ("solar", None, 0.0),
            ("unknown", "kg", 1.0),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_table_part(output_dir, name, rows[part::2], part)


def generate_edge_case_report(rng: Random) -> dict[str, reports.Sheet]:
    """Generate a report with malformed values and randomly missing rows, columns or sheets."""
    choice = rng.choice

    def sample_measures(count: int) -> list:
        return rng.choices(CELL_MEASURE_VALUES, k=count)

    labels = [*PLANTS, "North Area Total", "AREA TOTAL", "Grand total"]
    stations = [
        (choice(labels), choice(FUELS[:2]), choice(["A", None]), *sample_measures(2))
        for _ in range(14)
    ]
    areas = [
        (choice(AREAS) or None, *sample_measures(3)) for _ in range(rng.randrange(12))
    ]
    plants = [
        choice([(choice(PLANTS), *sample_measures(6))] * 5 + [()])
        for _ in range(rng.randrange(9))
    ]
    report_date = day(rng.randrange(5))
    days = [report_date] * 6 + [
        day(0),
        f"{report_date:%m/%d/%Y}",
        "13.1.2018",
        "2-JAN-2018",
        "soon",
        None,
    ]
    forecast = reports.build_forecast_sheet(stations, areas, choice(days))
    generation = reports.build_generation_sheet(plants, choice(days))
    forecast |= choice(
        [{}] * 6
        + [
            {(18, 2): "see AREA WISE DEMAND (yesterday)"},
            {(50, 14): "area wise demand"},
        ]
    )
    generation |= choice([{}] * 4 + [{(9, 12): "note"}, {(40, 0): "note"}])
    width = choice([4, 5, 11, 12] + [99] * 12)
    dropped_row = choice([20, 35, 40] + [-1] * 12)
    sheets = {
        choice(["Forecast"] * 9 + ["forecast"]): reports.drop_cells(
            forecast, lambda r, c: c >= width or r == dropped_row
        ),
        choice(["YesterdayGen"] * 9 + ["Cover"]): reports.drop_cells(
            generation, lambda r, c: r == dropped_row
        ),
    }
    return {
        name: {coord: value for coord, value in sheet.items() if value != ""}
        for name, sheet in sheets.items()
    }


def _name(rng: Random) -> str:
    report_date = day(rng.choice([*range(8), 30, 95]))
    stems = [f"{report_date}"] * 5 + [
        f"{report_date} (1)",
        f"{report_date}(22)",
        f"x_{report_date:%Y.%m_%d}",
    ]
    stems += ["2018-02-30", "notes", ".(1)"]
    stems += [
        f"{prefix}{report_date:{fmt}}"
        for prefix, fmt in product(["Daily Report ", "é"], ["%d-%m-%Y", "%d.%m.%y"])
    ]
    stems += [
        f"{report_date:%d%m-%Y}",
        f"{report_date:%d-%m%Y}",
        "daily_report 29-02-2018",
        "0000-01-01",
    ]
    return rng.choice(stems) + rng.choice([".xlsm"] * 4 + [".xls", ".XLSM", ".pdf", ""])


def _files(rng: Random) -> list[tuple]:
    unique_files = [
        *dict.fromkeys((rng.choice([1, 1, 2, 3]), _name(rng)) for _ in range(200)),
        (4, "2018-01-01"),
    ]
    sizes = [0, 5, 5, 6]
    timestamps = [moment(-525_000), moment(0), moment(1)]
    return [
        (
            file_id,
            folder_id,
            GRID_ID_BY_FOLDER[folder_id],
            name,
            rng.choice(sizes),
            rng.choice(timestamps),
        )
        for file_id, (folder_id, name) in zip(
            rng.sample(range(300), len(unique_files)), unique_files
        )
    ]


def _folders(rng: Random) -> list[tuple]:
    return [
        (
            folder_id,
            grid_id,
            f"/{folder_id}",
            _page_url(folder_id, "daily", 1),
            rng.choice([None, _page_url(folder_id, "monthly", 1)]),
        )
        for folder_id, grid_id in {**GRID_ID_BY_FOLDER, 9: 9}.items()
    ]


def _generate_overrides(rng: Random, files: list[tuple]) -> list[tuple]:
    overrides = []
    for override_id, (_, folder_id, _, name, _, _) in enumerate(
        rng.choices(files, k=70)
    ):
        source_name = rng.choice([name, name, _name(rng)])
        overrides.append(
            (
                override_id,
                folder_id,
                source_name,
                rng.choice([f"{day(override_id % 9)}.xls", _name(rng)]),
            )
        )
    return overrides


def _generate_workbooks(rng: Random, files: list[tuple]) -> list[tuple]:
    contents = [b"", b"a", b"b", b"b "]
    return [
        (file_id, folder_id, grid_id, name, timestamp, rng.choice(contents))
        for file_id, folder_id, grid_id, name, _, timestamp in files
    ]


def _generate_cells(rng: Random, files: list[tuple]) -> list[tuple]:
    unlisted_file, rows = (9_000, 1, 1), []
    for file_id, _, grid_id, *_ in [*files, unlisted_file]:
        cells = reports.build_cell_rows(
            file_id, generate_edge_case_report(rng), grid_id
        )
        rows += [(*cell[:-1], None) if rng.random() < 0.03 else cell for cell in cells]
    return rows


def _generate_stations(rng: Random) -> list[tuple]:
    column_values = [
        [1, 2],
        PLANTS[:-1],
        AREAS,
        FUELS,
        MEASURE_VALUES,
        MEASURE_VALUES,
        PRODUCERS,
    ]
    return [
        (station_id, *map(rng.choice, column_values))
        for station_id in rng.sample(range(100), 40)
    ]


def _generate_history(
    rng: Random, names: list, measures: int, days: list[int]
) -> list[tuple]:
    rows = []
    for file_id in rng.sample(range(400), 4 * len(days)):
        grid_id = rng.choice([1, 1, 2])
        loaded_at = moment(rng.randrange(2))
        report_date = day(rng.choice(days))
        for position in range(8):
            values = (
                rng.choice([report_date] * 20 + [None]),
                rng.choice(names),
                *rng.choices(MEASURE_VALUES, k=measures),
            )
            rows += [(file_id, position, grid_id, *values, loaded_at)] * rng.choice(
                [1] * 20 + [2, 5]
            )
    return rows


def _page_url(folder_id: int, feed: str, page_no: int) -> str:
    return f"https://zone{folder_id}.example/{'downloads' if folder_id == 2 else 'library'}/{feed}/list?a=1&page={page_no}"


def _generate_listing_pages(rng: Random) -> list[tuple]:
    link_templates = [
        '<a href="/download/{}">',
        "<A HREF=' ../download/{};v=1?x=/y '>",
        '<a href="{}?download">',
    ]
    link_templates += [
        '<a href="/Download/{}">',
        '<!-- <a href="/download/{}"> -->',
        '<a href="//mirror.example/download/">',
    ]
    pages = []
    for folder_id, feed, page_no in product(
        [1, 2, 3, 7], ["daily", "monthly"], [*range(7), 131, 132, 133]
    ):
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            names = [
                _name(rng).replace(" ", rng.choice([" ", "%20"]))
                for _ in range(rng.randrange(5))
            ]
            next_page_no = rng.choice([page_no + 1] * 6 + [page_no, 1, 131])
            pager_class = rng.choice(["page-link"] * 12 + ["page-link off"])
            html = "".join(rng.choice(link_templates).format(name) for name in names)
            html += f'<a class="{pager_class}" rel=next href="?a=1&amp;page={next_page_no}">'
            url = _page_url(folder_id, feed, rng.choice([page_no] * 9 + [2]))
            pages.append(
                (
                    folder_id,
                    feed,
                    page_no,
                    url,
                    moment(rng.randrange(2)),
                    rng.choice([html] * 20 + [None]),
                )
            )
    return [
        (page_id, *page)
        for page_id, page in zip(rng.sample(range(1000), len(pages)), pages)
    ]
