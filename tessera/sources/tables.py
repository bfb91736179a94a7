"""Declared schemas of the domain tables and a loader that applies them.

Reading with a declared schema keeps column types stable across files and
lets Spark skip schema inference; Parquet scans still prune columns and push
filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ratings": _schema(("user_id", _L), ("movie_id", _L), ("rating", _D), ("ts", _L)),
    "movies": _schema(("movie_id", _L), ("title", _S), ("genres_raw", _S)),
    "viewers": _schema(("user_id", _L), ("gender", _S), ("age", _I), ("occupation", _I),
                       ("zip_code", _S)),
    "job_cards": _schema(("card_id", _L), ("source", _S), ("title", _S), ("company", _S),
                         ("salary", _S), ("area", _S), ("tags", _S), ("com_info", _S),
                         ("education", _S), ("experience", _S),
                         ("lines", T.ArrayType(_S)), ("crawled_at", _TS)),
    "company_registry": _schema(("entry_no", _L), ("com_name", _S), ("com_type", _S),
                                ("com_size", _S)),
    "credit_accounts": _schema(
        ("id", _L), ("limit_bal", _D), ("sex", _I), ("education", _I), ("marriage", _I),
        ("age", _I), ("pay_0", _I), ("pay_2", _I), ("pay_3", _I), ("pay_4", _I),
        ("pay_5", _I), ("pay_6", _I),
        *[(f"bill_amt{i}", _D) for i in range(1, 7)],
        *[(f"pay_amt{i}", _D) for i in range(1, 7)],
        ("default_next_month", _I)),
    "learners": _schema(("id", _L), ("username", _S), ("real_name", _S), ("user_type", _S)),
    "subjects": _schema(("id", _L), ("name", _S), ("creator", _S), ("status", _S)),
    "study_records": _schema(("id", _L), ("title", _S), ("subject_id", _L),
                             ("subject_name", _S), ("summary", _S), ("creator", _S),
                             ("create_time", _TS), ("download_count", _I), ("duration", _I)),
    "subject_ratings": _schema(("user_id", _L), ("subject_id", _L), ("rating", _D)),
    "market_ticks": _schema(("snapshot_ts", _TS), ("kind", _S), ("code", _S), ("name", _S),
                            ("price", _D), ("prev_close", _D), ("change_pct", _D),
                            ("volume", _D), ("amount", _D)),
    "predictions": _schema(("item_id", _L), ("path", _S), ("true_label", _I),
                           ("true_name", _S), ("pred_label", _I), ("pred_name", _S),
                           ("confidence", _D)),
    "job_pages": _schema(("page_id", _L), ("kind", _S), ("city", _S), ("fetched_at", _TS), ("html", _S)),
    "quote_feed": _schema(("line_no", _L), ("polled_at", _TS), ("line", _S)),
    "training_log": _schema(("log_id", _L), ("run_id", _L), ("epoch", _I), ("phase", _S), ("batch", _I),
                            ("images", _I), ("correct", _I), ("loss", _D)),
    "image_files": _schema(("file_id", _L), ("path", _S), ("split", _S)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())),
                          ("label", _I)),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def load_many(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [load(spark, base, n) for n in names]
