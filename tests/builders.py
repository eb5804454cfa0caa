"""Test data builders. All stations, tax ids and addresses are synthetic."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricelake.marts.staging import stage_observations
from pricelake.marts.summary import market_observations
from pricelake.marts.validation import validated_observations
from pricelake.schemas import BRONZE_SCHEMA, HEADER_TO_COLUMN
from pricelake.storage.scratch import keep

BASE_MONDAY = date(2024, 1, 1)
INGESTED_AT = datetime(2024, 6, 1)
LATER_INGESTED_AT = datetime(2024, 7, 1)

DEFAULT_BRONZE_ROW = {
    "region_code": "SE",
    "state": "SP",
    "city": "São Paulo",
    "station_name": "Posto Azul",
    "tax_id": "00000001000100",
    "street": "Rua Um",
    "street_number": "10",
    "address_extra": None,
    "district": "Centro",
    "postcode": "01000-000",
    "product": "GASOLINA",
    "observed_on": "01/01/2024",
    "sale_price": "5,00",
    "purchase_price": None,
    "unit": "R$ / litro",
    "brand": "Branca",
    "source_file": "a.csv",
    "ingested_at": INGESTED_AT,
}


def tax_id(company: int, branch: int = 1) -> str:
    return f"{company:08d}{branch:04d}00"


def day(offset: int) -> date:
    return BASE_MONDAY + timedelta(days=offset)


def make_visit(
    station: int = 1,
    on: int = 0,
    price: float | str | None = "5,00",
    **overrides: object,
) -> dict:
    """Build a bronze row for ``station``, observed ``on`` days after ``BASE_MONDAY``."""
    sale_price = (
        f"{price:.3f}".replace(".", ",") if isinstance(price, int | float) else price
    )
    visit_fields = {
        "tax_id": tax_id(station),
        "observed_on": f"{day(on):%d/%m/%Y}",
        "sale_price": sale_price,
    }
    return DEFAULT_BRONZE_ROW | visit_fields | overrides


def make_arrow_table(
    rows: Iterable[Mapping | Sequence], schema: StructType | str
) -> pa.Table:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(fields))


def table(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: StructType | str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def bronze(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(spark, rows, BRONZE_SCHEMA)


def staged(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return stage_observations(bronze(spark, rows))


def validated(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return keep(validated_observations(staged(spark, rows)))


def make_market_observations(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return market_observations(validated(spark, rows))


def append_to_table(data_dir: Path, name: str, arrow_table: pa.Table) -> None:
    """Append ``arrow_table`` to the dataset table ``name`` as a new Parquet file."""
    folder = data_dir / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, folder / f"part-{len(list(folder.iterdir()))}.parquet")


def make_csv_bytes(
    rows: Iterable[Mapping],
    headers: Sequence[str] = tuple(HEADER_TO_COLUMN),
    encoding: str = "utf-8",
    line_terminator: str = "\n",
) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";", lineterminator=line_terminator)
    writer.writerow(headers)
    writer.writerows(
        [row.get(HEADER_TO_COLUMN.get(header, header)) for header in headers]
        for row in rows
    )
    return buffer.getvalue().encode(encoding)


def make_zip_bytes(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def put_files(folder: str | Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


def read_folder_files(folder: str | Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
