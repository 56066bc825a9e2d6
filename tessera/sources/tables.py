"""Declared schemas of the input tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`, so a column that changes type
upstream fails loudly at the scan instead of somewhere downstream. Reading with an
explicit schema also lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S, _B, _I = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "claims": _schema(
        ("claim_id", _L), ("created_at", _TS), ("amount", _D), ("amount_original", _D),
        ("language", _S), ("partner", _S), ("trip_type", _S), ("claim_state", _S),
        ("referral_source", _S), ("operator_reason", _S)),
    "claim_reviews": _schema(
        ("review_id", _L), ("claim_id", _L), ("created_at", _TS), ("finished_at", _TS),
        ("disruption_ok", _B), ("no_strike", _B), ("weather_ok", _B)),
    "legal_reviews": _schema(
        ("legal_id", _L), ("claim_id", _L), ("cost", _D), ("status", _S), ("court_status", _S),
        ("started_at", _TS), ("sent_to_court_at", _TS), ("court_reply_at", _TS)),
    "payouts": _schema(("payout_id", _L), ("claim_id", _L), ("account", _S), ("paid_at", _TS)),
    "quotes": _schema(
        ("quote_id", _L), ("ticker", _S), ("market", _S), ("day", _S), ("open", _D),
        ("high", _D), ("low", _D), ("close", _D), ("volume", _D), ("turnover", _D),
        ("scraped_at", _TS)),
    "quote_pages": _schema(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S)),
    "spot_prices": _schema(("instrument", _S), ("day", T.DateType()), ("close", T.DecimalType(18, 4))),
    "athletes": _schema(
        ("athlete_id", _L), ("name", _S), ("sex", _S), ("age", _S), ("height", _S), ("weight", _S),
        ("team", _S), ("year", _I), ("season", _S), ("city", _S), ("sport", _S), ("event", _S),
        ("medal", _S)),
    "applicants": _schema(
        ("applicant_id", _L), ("applied_at", _TS), ("income", _D), ("credit_limit", _L),
        ("rating", _L), ("cards", _I), ("age", _I), ("education", _I), ("gender", _S),
        ("student", _S), ("married", _S), ("ethnicity", _S), ("balance", _L)),
    "income_survey": _schema(
        ("person_id", _L), ("age", _I), ("workclass", _S), ("fnlwgt", _I), ("education", _S),
        ("education_num", _I), ("marital_status", _S), ("occupation", _S), ("capital_gain", _I),
        ("capital_loss", _I), ("hours_per_week", _I), ("native_country", _S), ("income", _S)),
    "run_metrics": _schema(
        ("run_id", _S), ("metric", _S), ("step", _L), ("timestamp_ms", _L), ("value", _D)),
    "image_samples": _schema(
        ("image_id", _L), ("label", _I), ("height", _I), ("width", _I), ("channels", _I),
        ("pixels", T.ArrayType(_D))),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
