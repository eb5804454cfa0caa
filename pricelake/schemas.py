"""Column names and schemas shared across layers."""

from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

# Maps the published CSV headers, in their usual order, to bronze column names.
HEADER_TO_COLUMN = {
    "Regiao - Sigla": "region_code",
    "Estado - Sigla": "state",
    "Municipio": "city",
    "Revenda": "station_name",
    "CNPJ da Revenda": "tax_id",
    "Nome da Rua": "street",
    "Numero Rua": "street_number",
    "Complemento": "address_extra",
    "Bairro": "district",
    "Cep": "postcode",
    "Produto": "product",
    "Data da Coleta": "observed_on",
    "Valor de Venda": "sale_price",
    "Valor de Compra": "purchase_price",
    "Unidade de Medida": "unit",
    "Bandeira": "brand",
}

RAW_COLUMNS = tuple(HEADER_TO_COLUMN.values())
LINEAGE_COLUMNS = ("source_file", "ingested_at")
BRONZE_COLUMNS = RAW_COLUMNS + LINEAGE_COLUMNS

BRONZE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*RAW_COLUMNS, "source_file")]
    + [StructField("ingested_at", TimestampNTZType())]
)

STATES_SCHEMA = "state string, state_name string, region string"
MANIFEST_SCHEMA = "entry_no bigint, source_name string, kind string, uri string"
PORTAL_SCHEMA = "uri string, status_code int, file_bytes binary"
FILE_TABLE_SCHEMA = "file_name string, file_bytes binary"
LEDGER_SCHEMA = "entry_key string, sha256 string"
ARRIVAL_SCHEMA = (
    "arrival_id bigint, arrived_at timestamp_ntz, file_name string, file_bytes binary"
)

PRICE_TYPE = "decimal(10,3)"

# One observation is the price of one product at one station on one day.
OBSERVATION_KEY = ("tax_id", "product", "observed_on")
STATION_SERIES_KEY = ("tax_id", "product")
STATE_SERIES_KEY = ("state", "product")
STATE_MARKET_KEY = ("week", "state", "product")
CITY_MARKET_KEY = ("week", "state", "city", "product")
