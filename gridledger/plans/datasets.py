"""Names, headers and sort order of the CSV datasets published by the extraction jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from gridledger.sources.csv_files import write_csv


@dataclass(frozen=True)
class CsvDataset:
    """A ``<name>.csv`` dataset. Rows are sorted by ``order`` within each partition to avoid a shuffle."""

    name: str
    headers: Mapping[str, str]
    order: Sequence[str]

    def write(self, df: DataFrame, path: str) -> None:
        write_csv(df.sortWithinPartitions(*self.order), path, self.headers)


AREAS = CsvDataset(
    "area_demand_supply",
    {"area": "Area", "demand": "Demand", "supply": "Supply", "report_date": "Date"},
    order=("report_date", "file_id", "row_idx"),
)
GENERATION = CsvDataset(
    "plant_generation",
    {
        "report_date": "date",
        "power_plant_name": "power_plant_name",
        "energy_kwh": "energy_produced(kWH)",
        "fuel_cost": "fuel_cost",
        "day_peak": "day_peak",
        "evening_peak": "evening_peak",
        "forecast_day_peak": "forecast_day_peak",
        "forecast_evening_peak": "forecast_evening_peak",
    },
    order=("report_date", "file_id", "col_idx"),
)
LATEST_GENERATION = replace(GENERATION, name="latest_generation")
REGISTRY = CsvDataset(
    "station_registry",
    {
        "power_station": "Power Station Name",
        "fuel_type": "Fuel Type",
        "producer": "Producer",
        "installed_capacity": "Installed Capacity",
        "present_capacity": "Present Capacity",
        "area": "Area",
    },
    order=("file_name", "file_id", "row_idx"),
)
NEW_STATIONS = CsvDataset(
    "new_stations",
    {"file_name": "File", "power_station": "Power Station Name"},
    REGISTRY.order,
)
