"""Small, manually maintained inputs: lookup tables and the source manifest."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from pricelake.errors import PricelakeError
from pricelake.schemas import MANIFEST_SCHEMA, STATES_SCHEMA
from pricelake.storage.folders import Folder

# Portuguese aliases accepted for YAML manifest keys.
MANIFEST_KEY_ALIASES = {
    "fontes": "sources",
    "nome": "name",
    "tipo": "kind",
    "url": "uri",
}

# Brazil's 27 federative units: code, name and region.
BRAZILIAN_STATES = (
    ("AC", "Acre", "Norte"),
    ("AL", "Alagoas", "Nordeste"),
    ("AP", "Amapá", "Norte"),
    ("AM", "Amazonas", "Norte"),
    ("BA", "Bahia", "Nordeste"),
    ("CE", "Ceará", "Nordeste"),
    ("DF", "Distrito Federal", "Centro-Oeste"),
    ("ES", "Espírito Santo", "Sudeste"),
    ("GO", "Goiás", "Centro-Oeste"),
    ("MA", "Maranhão", "Nordeste"),
    ("MT", "Mato Grosso", "Centro-Oeste"),
    ("MS", "Mato Grosso do Sul", "Centro-Oeste"),
    ("MG", "Minas Gerais", "Sudeste"),
    ("PA", "Pará", "Norte"),
    ("PB", "Paraíba", "Nordeste"),
    ("PR", "Paraná", "Sul"),
    ("PE", "Pernambuco", "Nordeste"),
    ("PI", "Piauí", "Nordeste"),
    ("RJ", "Rio de Janeiro", "Sudeste"),
    ("RN", "Rio Grande do Norte", "Nordeste"),
    ("RS", "Rio Grande do Sul", "Sul"),
    ("RO", "Rondônia", "Norte"),
    ("RR", "Roraima", "Norte"),
    ("SC", "Santa Catarina", "Sul"),
    ("SP", "São Paulo", "Sudeste"),
    ("SE", "Sergipe", "Nordeste"),
    ("TO", "Tocantins", "Norte"),
)


def load_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a lookup table with an explicit schema from a comma-separated ``.csv`` with a header, or from Parquet.

    A CSV whose header or values do not match the schema fails instead of being read by position.
    """
    reader = spark.read.schema(schema)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    return reader.parquet(path)


def load_states(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load the states lookup table from ``path``, defaulting to the built-in Brazilian states."""
    if path is None:
        return spark.createDataFrame(BRAZILIAN_STATES, STATES_SCHEMA).coalesce(1)
    return load_lookup(spark, path, STATES_SCHEMA)


def load_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Load the manifest of sources to fetch: ``entry_no``, ``source_name``, ``kind`` and ``uri``.

    Accepts a lookup table with those columns, or a YAML file whose ``sources`` each have a ``name``, a ``uri``
    and optionally a ``kind``. YAML requires the PyYAML package.
    """
    if not path.endswith((".yml", ".yaml")):
        return load_lookup(spark, path, MANIFEST_SCHEMA)
    try:
        import yaml
    except ImportError as error:
        raise PricelakeError(
            "Reading a YAML manifest needs the PyYAML package"
        ) from error
    folder, name = posixpath.split(path)
    document = _normalize_manifest_keys(
        yaml.safe_load(Folder(spark, folder or ".").read_text(name)) or {}
    )
    sources = map(_normalize_manifest_keys, document.get("sources") or [])
    entries = [
        (number, str(entry["name"]), entry.get("kind"), entry["uri"])
        for number, entry in enumerate(sources, 1)
    ]
    return spark.createDataFrame(entries, MANIFEST_SCHEMA)


def _normalize_manifest_keys(config: dict) -> dict:
    return {MANIFEST_KEY_ALIASES.get(key, key): value for key, value in config.items()}
