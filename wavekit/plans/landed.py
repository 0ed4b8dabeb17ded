"""Reading landed response files back, without the archives they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.plans.etl import landing_dir
from wavekit.plans.publish import publish
from wavekit.session import checkpoint_dir
from wavekit.sources.archives import extract_members, parse_landed_records
from wavekit.sources.waves import read_archives
from wavekit.spec import DEFAULT_SPEC, SurveySpec

#: Column types, narrowest first, and the text that fits each.
RAW_TYPES = {
    "int": lambda v: v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("int").isNotNull(),
    "bigint": lambda v: v.rlike(r"^[+-]?[0-9]+$") & v.try_cast("bigint").isNotNull(),
    "double": lambda v: v.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"),
    "timestamp": lambda v: v.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$") & v.try_cast("timestamp").isNotNull(),
    "boolean": lambda v: F.lower(v).isin("true", "false"),
}


def landed_files(spark: SparkSession, tables_dir: str, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Land the archives' response files: the manifest rows (see ``extract_members``) of those that landed."""
    checkpoint_dir(spark)
    landed = extract_members(read_archives(spark, tables_dir), landing_dir(spark), (spec.response_member,), spec)
    return landed.where("status = 'SUCCESS'").checkpoint()


def landed_records(files: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Every record in the listed files, by each file's own header."""
    return parse_landed_records(files, landing_dir(files.sparkSession), spec.response_member).checkpoint()


def table_columns(names: list[str]) -> dict[str, str]:
    """A table's column for each header name; of names that differ in case only, later ones get a number."""
    taken, out = set(), {}
    for name in names:
        column, n = name, 1
        while column.lower() in taken:
            n += 1
            column = f"{name}_{n}"
        taken.add(column.lower())
        out[name] = column
    return out


def raw_types(files: DataFrame, records: DataFrame) -> DataFrame:
    """(wave, column_name, type): the first type that fits all values of a wave's column."""
    values = records.select("wave", F.explode("fields").alias("column_name", "value")).where("value is not null")
    fits = [F.every(fit(F.col("value"))).alias(name) for name, fit in RAW_TYPES.items()]
    found = values.groupBy("wave", "column_name").agg(*fits)
    first = F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in RAW_TYPES], F.lit("string"))
    names = files.select("wave", F.explode("columns").alias("column_name")).distinct()
    return names.join(found, ["wave", "column_name"], "left").select("wave", "column_name", first.alias("type"))


def load_landed_waves(spark: SparkSession, tables_dir: str, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Store each wave's landed records as a typed table ``landed_wave_YYYY``.

    Every record stays, under the names of its file's header; nothing is
    renamed or cleaned.  Table columns can't differ in case only, so further
    headers of that kind get a number (see ``table_columns``).  Returns files,
    rows and columns per wave.
    """
    files = landed_files(spark, tables_dir, spec)
    records = landed_records(files)
    types: dict[str, list] = {}
    for r in raw_types(files, records).orderBy("wave", "column_name").collect():
        types.setdefault(r["wave"], []).append((r["column_name"], r["type"]))
    for wave, columns in types.items():
        own = records.where(F.col("wave") == wave)
        stored = table_columns([name for name, _ in columns])
        publish(own.select(*[F.col("fields")[name].try_cast(kind).alias(stored[name]) for name, kind in columns]), f"landed_wave_{wave}")
    counted = records.groupBy("wave").agg(F.count(F.lit(1)).alias("rows"))
    names = files.select("wave", F.explode("columns").alias("c")).groupBy("wave").agg(F.count_distinct("c").cast("int").alias("columns"))
    return files.groupBy("wave").agg(F.count(F.lit(1)).alias("files")).join(counted, "wave", "left").join(names, "wave", "left").select(
        "wave", "files", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"), F.coalesce("columns", F.lit(0)).alias("columns"))


def landed_column_types(spark: SparkSession, tables_dir: str, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Each wave's column types as its landed files suggest them, and after conforming."""
    files = landed_files(spark, tables_dir, spec)
    raw = raw_types(files, landed_records(files)).select(
        "wave", F.lit("raw").alias("stage"), "column_name", "type", F.lit(True).alias("nullable"))
    fixed = (spec.id_column, spec.wave_column)
    contract = F.array(*[
        F.struct(F.lit("conformed").alias("stage"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("type"), F.lit(f.name not in fixed).alias("nullable"))
        for f in spec.contract
    ])
    return raw.unionByName(files.select("wave").distinct().select("wave", F.inline(contract)))
