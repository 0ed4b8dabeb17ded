"""Archive-to-report jobs: extraction, loading, quarantine and the full ETL run.

``run_survey_etl`` is the production entry point: it lands every archive
member once, checks every wave, header and id before anything is published,
cuts lineage with a reliable checkpoint of the harmonized rows (so a lost
executor recomputes from the checkpoint, not from the archives) and then
publishes both reports and the records it set apart.  A failed check raises :class:`ContractViolation`
naming the wave and column, leaving earlier tables untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.operators import records as rec
from wavekit.operators import reports
from wavekit.operators.conform import ContractViolation, clean
from wavekit.plans.publish import publish, publish_partitions
from wavekit.session import checkpoint_dir, output_dir
from wavekit.sources.archives import extract_members, parse_landed_records, parse_member_records
from wavekit.sources.waves import read_archives
from wavekit.spec import DEFAULT_SPEC, SurveySpec

MANIFEST_TABLE = "archive_manifest"
ARCHIVED_RESPONSES_TABLE = "archived_responses"
QUARANTINE_TABLE = "archive_quarantine"
RAW_RECORDS_TABLE = "raw_wave_records"
CODEBOOKS_TABLE = "archived_codebooks"
MANIFEST_COLUMNS = ["path", "wave", "member", "status", "bytes", "header"]


def landing_dir(spark: SparkSession) -> str:
    return output_dir(spark, "landing")


def extract_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every archive's members and return one status row per member.

    The manifest is stored as a table by the same job that lands the files,
    so the archives are unpacked exactly once per run.
    """
    manifest = extract_members(read_archives(spark, tables_dir), out_dir or landing_dir(spark))
    return publish(manifest, MANIFEST_TABLE).select(*MANIFEST_COLUMNS)


def response_records(spark: SparkSession, tables_dir: str, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    return parse_member_records(read_archives(spark, tables_dir), spec.response_member)


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived response records whose id breaks the contract, with the reason."""
    return rec.contract_violations(response_records(spark, tables_dir))


def archive_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names per wave across the archived response files."""
    manifest = extract_members(read_archives(spark, tables_dir), None)
    return rec.archive_schema_drift(manifest)


def load_archived_waves(spark: SparkSession, tables_dir: str, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Conform archived response records; quarantine invalid ids; store both.

    Parsed records are checkpointed once and both tables are written from
    the checkpoint.
    """
    archives = read_archives(spark, tables_dir)
    rec.require_headers(extract_members(archives, None, (spec.response_member,), spec), spec)
    checkpoint_dir(spark)
    records = parse_member_records(archives, spec.response_member).checkpoint()
    publish(rec.contract_violations(records, spec), QUARANTINE_TABLE)
    return publish(rec.conform_records(records, spec), ARCHIVED_RESPONSES_TABLE)


def land_raw_waves(spark: SparkSession, tables_dir: str, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Every archived response record as a schema-free row, partitioned by wave."""
    records = response_records(spark, tables_dir, spec)
    table = publish_partitions(records, RAW_RECORDS_TABLE, "wave", expected=spec.waves)
    return table.select("wave", "path", "record", "fields")


def parse_archived_codebooks(spark: SparkSession, tables_dir: str, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Every archived codebook parsed into one question table."""
    records = parse_member_records(read_archives(spark, tables_dir), spec.codebook_member)
    return publish(rec.codebook_rows(records), CODEBOOKS_TABLE)


def check_waves(manifest: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> None:
    """Stop when a wave has no readable response member."""
    ok = {
        r["wave"]
        for r in manifest.where((F.col("member") == spec.response_member) & (F.col("status") == "SUCCESS"))
        .select("wave").distinct().collect()
    }
    for wave in spec.waves:
        if wave not in ok:
            raise ContractViolation(f"wave {wave}: no readable {spec.response_member} in any archive")


def check_records(rejected: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> None:
    """Stop at the first record that breaks the contract."""
    hit = rejected.limit(1).collect()
    if hit:
        r = hit[0]
        column = spec.stored_name(r["wave"], spec.id_column)
        raise ContractViolation(
            f"wave {r['wave']}: column {column} is {r['reason']} in {r['path']} record {r['record']}"
        )


def run_survey_etl(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, on_invalid: str = "quarantine",
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """The full pipeline over the stored archives table."""
    return run_pipeline(read_archives(spark, tables_dir), out_dir, on_invalid, spec)


def run_pipeline(
    archives: DataFrame, out_dir: str | None = None, on_invalid: str = "quarantine", spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Archives in, both report tables out; one status row per wave.

    Records that break the contract go to the quarantine table, with path,
    record number and reason; with ``on_invalid='fail'`` the first one stops
    the run.  A wave without responses or a missing contract column always
    does.  Everything is checked before the first table is written.  ``rows``
    and ``quarantined`` add up to the wave's response records.
    """
    if on_invalid not in ("quarantine", "fail"):
        raise ValueError(f"on_invalid must be 'quarantine' or 'fail', not {on_invalid!r}")
    spark = archives.sparkSession
    checkpoint_dir(spark)
    folder = out_dir or landing_dir(spark)
    manifest = extract_members(archives, folder, spec=spec).checkpoint()
    check_waves(manifest, spec)
    rec.require_headers(manifest, spec)
    needed = {spec.stored_name(wave, name) for wave in spec.waves for name in spec.contract_columns}
    records = parse_landed_records(manifest, folder, spec.response_member, needed).checkpoint()
    rejected = rec.contract_violations(records, spec)
    if on_invalid == "fail":
        check_records(rejected, spec)
    h = clean(rec.conform_records(records, spec), spec).checkpoint()
    publish(manifest, MANIFEST_TABLE)
    publish(rejected, QUARANTINE_TABLE)
    publish(reports.first_choice_report(h, spec), "Primary_language_data")
    publish(reports.usage_report(h, spec), "explode_language_data")
    loaded = h.groupBy(F.col(spec.wave_column).alias("wave")).agg(F.count(F.lit(1)).alias("rows"))
    set_apart = rejected.groupBy("wave").agg(F.count(F.lit(1)).alias("quarantined"))
    waves = spark.range(1).select(F.explode(F.array(*[F.lit(w) for w in spec.waves])).alias("wave"))
    zero = F.lit(0).cast("bigint")
    return waves.join(loaded, "wave", "left").join(set_apart, "wave", "left").select(
        "wave", F.lit("SUCCESS").alias("status"), F.coalesce("rows", zero).alias("rows"),
        F.coalesce("quarantined", zero).alias("quarantined"),
    )
