"""Restore the pipeline's folders from a dataset that stores their contents as tables."""

from pricelake.dataset import Dataset
from pricelake.locations import Locations
from pricelake.sources.bronze import bronze_table
from pricelake.sources.files import write_files
from pricelake.storage.scratch import resolve_output_folder
from pricelake.storage.table import Table


def restore_downloads(dataset: Dataset, root: str | None) -> Locations:
    """Write the files in ``landed_files`` to the download folder under ``root``."""
    locations = Locations.under(resolve_output_folder(dataset.spark, root))
    write_files(dataset.table("landed_files"), locations.downloads)
    return locations


def restore_samples(dataset: Dataset, root: str | None) -> Locations:
    """Write the files in ``sample_files`` to the sample folder under ``root``."""
    locations = Locations.under(resolve_output_folder(dataset.spark, root))
    write_files(dataset.table("sample_files"), locations.samples)
    return locations


def bootstrap_bronze_and_ledger(dataset: Dataset, locations: Locations) -> None:
    """Initialize the bronze and ledger tables from the dataset without copying data, unless they already exist."""
    tables = {
        "bronze_prices": bronze_table(dataset.spark, locations.bronze),
        "ingest_ledger": Table(dataset.spark, locations.ledger),
    }
    for name, table in tables.items():
        if not table.exists():
            table.adopt(dataset.path(name))
