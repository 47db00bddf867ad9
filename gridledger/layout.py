"""Cell positions of the data in a daily report. Row and column indexes are zero-based.

The defaults describe the standard report. Pass another instance to read a different report format.
"""

from dataclasses import dataclass

FORECAST_SHEET = "Forecast"
GENERATION_SHEET = "YesterdayGen"
REPORT_SHEETS = (FORECAST_SHEET, GENERATION_SHEET)

# The fields of each dataset, in the order they appear on the sheet.
AREA_MEASURES = ("demand", "supply", "load_shed")
AREA_FIELDS = ("area", *AREA_MEASURES)
CAPACITIES = ("installed_capacity", "present_capacity")
STATION_ATTRIBUTES = ("fuel_type", "producer", *CAPACITIES)
STATION_FIELDS = ("power_station", *STATION_ATTRIBUTES)
PLANT_MEASURES = (
    "energy_kwh",
    "fuel_cost",
    "day_peak",
    "evening_peak",
    "forecast_day_peak",
    "forecast_evening_peak",
)


@dataclass(frozen=True)
class AreaLayout:
    """Layout of the per-area demand and supply block, located at an offset below an anchor caption."""

    sheet: str = FORECAST_SHEET
    anchor: str = "Area wise Demand"
    offset: int = 3
    height: int = 9
    first_column: int = 9
    date_marker: str = "(Yesterday)"
    date_column: int = 3

    @property
    def columns(self) -> dict[str, int]:
        return {
            name: index for index, name in enumerate(AREA_FIELDS, self.first_column)
        }

    @property
    def min_width(self) -> int:
        """Minimum number of sheet columns. The supply column is required; load shed is optional."""
        return self.columns["supply"] + 1


@dataclass(frozen=True)
class StationLayout:
    """Layout of the station list, which is split into areas by subtotal rows."""

    sheet: str = FORECAST_SHEET
    first_row: int = 6
    first_column: int = 0
    subtotal_marker: str = "area total"

    @property
    def columns(self) -> dict[str, int]:
        return {
            name: index for index, name in enumerate(STATION_FIELDS, self.first_column)
        }

    @property
    def min_width(self) -> int:
        return self.first_column + len(STATION_FIELDS)


@dataclass(frozen=True)
class PlantLayout:
    """Layout of the generation sheet, which has one column per plant."""

    sheet: str = GENERATION_SHEET
    date_row: int = 1
    date_column: int = 0
    name_row: int = 2
    first_measure_row: int = 30
    first_column: int = 1

    @property
    def rows(self) -> dict[str, int]:
        measures = {
            name: index
            for index, name in enumerate(PLANT_MEASURES, self.first_measure_row)
        }
        return {"power_plant_name": self.name_row, **measures}

    @property
    def min_height(self) -> int:
        return self.first_measure_row + len(PLANT_MEASURES)


@dataclass(frozen=True)
class ReportLayout:
    """Area, station and plant layouts for one report format."""

    areas: AreaLayout = AreaLayout()
    stations: StationLayout = StationLayout()
    plants: PlantLayout = PlantLayout()


@dataclass(frozen=True)
class MonthlyLayout:
    """Layout of the monthly report. Each sheet starts with a name column, followed by its measure columns."""

    measures: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("Areas", ("demand", "supply")),
        ("Plants", ("energy_kwh", "fuel_cost")),
    )
    first_row: int = 4
    month_row: int = 1
    month_column: int = 1


STANDARD = ReportLayout()
MONTHLY = MonthlyLayout()
