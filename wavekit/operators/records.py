"""Operators over parsed archive records and the extraction manifest.

A parsed record carries its fields as a map keyed by the file's own header
names, so conforming a record is a by-name lookup: column order inside a
file never matters and files of one wave may differ in order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavekit.functions.ids import id_text_reason
from wavekit.operators.conform import ContractViolation
from wavekit.spec import DEFAULT_SPEC, SurveySpec


def stored_field(name: str, spec: SurveySpec = DEFAULT_SPEC) -> F.Column:
    """A contract column's text, looked up under the name its wave uses."""
    expr = None
    for wave in spec.renames:
        stored = spec.stored_name(wave, name)
        if stored != name:
            expr = (expr if expr is not None else F).when(F.col("wave") == wave, F.col("fields")[stored])
    plain = F.col("fields")[name]
    return plain if expr is None else expr.otherwise(plain)


def contract_violations(records: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Records that break the contract, with the reason.

    'missing', 'not_integer' and 'out_of_range' concern the respondent id;
    'malformed' records have more or fewer fields than their file's header.
    """
    raw = stored_field(spec.id_column, spec)
    return (
        records.select("path", "wave", "record", raw.alias("raw_value"), "problem")
        .withColumn("reason", F.when(F.col("problem").isNotNull(), "malformed").otherwise(id_text_reason("raw_value")))
        .where(F.col("reason").isNotNull())
        .drop("problem")
    )


def conform_records(records: DataFrame, spec: SurveySpec = DEFAULT_SPEC, keep_source: bool = False) -> DataFrame:
    """Well-formed records with a valid id as uncleaned contract rows (text kept exactly)."""
    raw_id = stored_field(spec.id_column, spec)
    cols = []
    for fld in spec.contract:
        if fld.name == spec.wave_column:
            cols.append(F.col("wave").alias(fld.name))
        elif fld.name == spec.id_column:
            cols.append(raw_id.cast("int").alias(fld.name))
        else:
            cols.append(stored_field(fld.name, spec).cast(fld.dataType).alias(fld.name))
    extra = [F.col("path"), F.col("record")] if keep_source else []
    return records.where(F.col("problem").isNull() & id_text_reason(raw_id).isNull()).select(*cols, *extra)


def missing_header_columns(manifest: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """(path, wave, column) for every contract column a response file lacks."""
    responses = manifest.where((F.col("member") == spec.response_member) & (F.col("status") == "SUCCESS"))
    needed = [c for c in spec.contract_columns if c != spec.wave_column]
    parts = []
    for name in needed:
        stored = F.lit(name)
        for wave in spec.renames:
            alt = spec.stored_name(wave, name)
            if alt != name:
                stored = F.when(F.col("wave") == wave, F.lit(alt)).otherwise(stored)
        parts.append(
            responses.select("path", "wave", stored.alias("column")).where(
                ~F.array_contains(F.col("columns"), F.col("column"))
            )
        )
    return reduce(DataFrame.unionByName, parts)


def require_headers(manifest: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> None:
    """Stop, naming file and column, when a response file lacks a contract column."""
    hit = missing_header_columns(manifest, spec).limit(1).collect()
    if hit:
        r = hit[0]
        raise ContractViolation(f"wave {r['wave']}: file {r['path']} lacks contract column {r['column']}")


def archive_schema_drift(manifest: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Per wave and column name: readable response files having it, of all files."""
    files = manifest.where((F.col("member") == spec.response_member) & (F.col("status") == "SUCCESS"))
    per_wave = files.groupBy("wave").agg(F.count_distinct("path").alias("files"))
    names = files.select("wave", "path", F.explode(F.array_distinct("columns")).alias("column_name"))
    counted = names.groupBy("wave", "column_name").agg(F.count_distinct("path").alias("files_with"))
    return counted.join(per_wave, "wave").select("wave", "column_name", "files_with", "files")


CODEBOOK_FIELDS = ("qid", "qname", "question", "type", "selector")


def codebook_rows(records: DataFrame) -> DataFrame:
    """Parsed codebook records as (path, wave, qid, qname, question, type, selector)."""
    return records.select(
        "path", "wave", *[F.col("fields")[c].alias(c) for c in CODEBOOK_FIELDS]
    )
