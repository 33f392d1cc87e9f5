"""Fitted-encoder jobs: state is fitted on training rows of the recorded split only.

``prepare_matrix`` chains rare grouping, median fill, optional scaling and one
categorical encoding into the model-ready ``features`` vector used by the learners.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators import encoders as E
from staysight.session import stored
from staysight.plans.common import ELIGIBLE_SQL, SPLIT_SQL, eligible_with_split, stays_sql, with_ctes
from staysight.sources.encounters import COUNT_COLUMNS, TEXT_COLUMNS

ORDINAL_COLUMNS = ["race", "payer_code", "medical_specialty"]
KEYS = ["encounter_id", "patient_nbr", "split", "label"]


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible_with_split(spark, data_dir).filter(F.col("split") == "train")


def _held_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return eligible_with_split(spark, data_dir).filter(F.col("split") != "train")


def rare_categories(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Keep-list of each text column: values in at least 100 training rows, plus ``Missing``."""
    return E.fit_rare_categories(_training(spark, data_dir), TEXT_COLUMNS, min_count)


def _text_long_sql(source: str) -> str:
    return "\nUNION ALL ".join(f"SELECT '{c}' AS column_name, coalesce({c}, 'Missing') AS value FROM {source}" for c in TEXT_COLUMNS)


RARE_CATEGORIES_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL, SPLIT_SQL) + """,
tr AS (SELECT * FROM labelled WHERE split = 'train'),
l AS (""" + _text_long_sql("tr") + """),
c AS (SELECT column_name, value, count(*) AS training_rows FROM l GROUP BY ALL),
cols AS (SELECT DISTINCT column_name FROM (""" + "\nUNION ALL ".join(f"SELECT '{c}' AS column_name" for c in TEXT_COLUMNS) + """))
SELECT column_name, value, training_rows FROM c WHERE training_rows >= 100 OR value = 'Missing'
UNION ALL
SELECT column_name, 'Missing', 0 FROM cols
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.column_name = cols.column_name AND c.value = 'Missing')"""


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians of the eight counts (mean of the middle two when even)."""
    return E.fit_medians(_training(spark, data_dir), COUNT_COLUMNS)


_COUNT_LONG_TRAIN = "l AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM labelled WHERE split = 'train'" for c in COUNT_COLUMNS
) + ")"

MEDIAN_IMPUTE_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL, SPLIT_SQL, _COUNT_LONG_TRAIN) + """
SELECT column_name, quantile_cont(v, 0.5) AS median FROM l WHERE v IS NOT NULL GROUP BY 1"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population standard deviation of each count (0 as 1.0)."""
    return E.fit_scaler(_training(spark, data_dir), COUNT_COLUMNS)


STANDARDIZE_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL, SPLIT_SQL, _COUNT_LONG_TRAIN) + """
SELECT column_name, avg(v) AS mean, CASE WHEN stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS std FROM l GROUP BY 1"""


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot slots: sorted distinct training values of each text column."""
    return E.fit_vocabulary(_training(spark, data_dir), TEXT_COLUMNS)


ONE_HOT_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL, SPLIT_SQL) + """,
tr AS (SELECT * FROM labelled WHERE split = 'train'),
l AS (SELECT DISTINCT * FROM (""" + _text_long_sql("tr") + """))
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE C) - 1 AS INT) AS slot FROM l"""


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out stays' race, payer and specialty as sorted-vocabulary indexes (unseen -1)."""
    vocab = E.fit_vocabulary(_training(spark, data_dir), ORDINAL_COLUMNS)
    coded = E.apply_ordinal(_held_out(spark, data_dir), vocab, ORDINAL_COLUMNS)
    return coded.select("encounter_id", *[f"{c}_code" for c in ORDINAL_COLUMNS])


ORDINAL_ENCODE_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL, SPLIT_SQL) + """,
tr AS (SELECT * FROM labelled WHERE split = 'train'),
""" + ",\n".join(
    f"v_{c} AS (SELECT value, CAST(row_number() OVER (ORDER BY value COLLATE C) - 1 AS INT) AS slot "
    f"FROM (SELECT DISTINCT coalesce({c}, 'Missing') AS value FROM tr))"
    for c in ORDINAL_COLUMNS
) + """
SELECT h.encounter_id, """ + ", ".join(f"coalesce(v_{c}.slot, -1) AS {c}_code" for c in ORDINAL_COLUMNS) + """
FROM labelled h """ + " ".join(f"LEFT JOIN v_{c} ON coalesce(h.{c}, 'Missing') = v_{c}.value" for c in ORDINAL_COLUMNS) + """
WHERE h.split <> 'train'"""


def target_encode(spark: SparkSession, data_dir: str, smoothing: float = 20.0) -> DataFrame:
    """Smoothed training readmission rate of each held-out stay's specialty (unseen: prior)."""
    stats = E.fit_target_encoding(_training(spark, data_dir), "medical_specialty")
    enc = E.apply_target_encoding(_held_out(spark, data_dir), stats, "medical_specialty", "medical_specialty_te", smoothing=smoothing)
    return enc.select("encounter_id", "medical_specialty_te")


TARGET_ENCODE_SQL = with_ctes(stays_sql(), ELIGIBLE_SQL, SPLIT_SQL) + """,
tr AS (SELECT * FROM labelled WHERE split = 'train'),
pr AS (SELECT avg(label) AS prior FROM tr),
s AS (SELECT coalesce(medical_specialty, 'Missing') AS value, count(*) AS c, sum(label) AS k FROM tr GROUP BY 1)
SELECT h.encounter_id, (coalesce(s.k, 0) + 20 * pr.prior) / (coalesce(s.c, 0) + 20) AS medical_specialty_te
FROM labelled h CROSS JOIN pr LEFT JOIN s ON coalesce(h.medical_specialty, 'Missing') = s.value
WHERE h.split <> 'train'"""


# ---------------------------------------------------------------- model matrix

ENCODINGS = ("ordinal", "onehot", "target")


def prepare_matrix(
    table: DataFrame,
    categorical: list[str],
    numeric: list[str],
    *,
    encoding: str = "ordinal",
    scale: bool = False,
    rare_min_count: int = 100,
) -> tuple[DataFrame, list[str]]:
    """Model-ready rows: keys, label, split and a ``features`` vector; plus slot names.

    Every fitted step (keep-lists, medians, scaling, vocabularies, target rates) reads
    the ``split = 'train'`` rows only.
    """
    if encoding not in ENCODINGS:
        raise ValueError(f"unknown encoding: {encoding}")
    train = table.filter(F.col("split") == "train")
    keep = E.fit_rare_categories(train, categorical, rare_min_count)
    data = E.apply_rare_categories(table, keep, categorical)
    data = data.select(*[F.col(c).cast("double").alias(c) if c in numeric else F.col(c) for c in data.columns])
    medians = E.fit_medians(train.select(*numeric), numeric)
    data = E.apply_medians(data, medians, numeric)
    if scale:
        scaler = E.fit_scaler(data.filter(F.col("split") == "train"), numeric)
        data = E.apply_scaler(data, scaler, numeric)
    idx_cols = [f"{c}__idx" for c in categorical]
    if encoding == "target":
        encoded = data
        train_stats = {c: E.fit_target_encoding(data.filter(F.col("split") == "train"), c) for c in categorical}
        for c in categorical:
            is_train = encoded.filter(F.col("split") == "train")
            rest = encoded.filter(F.col("split") != "train")
            encoded = E.apply_target_encoding(is_train, train_stats[c], c, f"{c}__te", out_of_fold=True).unionByName(
                E.apply_target_encoding(rest, train_stats[c], c, f"{c}__te")
            )
        inputs = numeric + [f"{c}__te" for c in categorical]
        assembled = VectorAssembler(inputCols=inputs, outputCol="features").transform(encoded)
        return assembled, inputs
    indexer = StringIndexer(inputCols=categorical, outputCols=idx_cols, handleInvalid="keep", stringOrderType="alphabetAsc")
    stages = [indexer]
    if encoding == "onehot":
        oh_cols = [f"{c}__oh" for c in categorical]
        stages.append(OneHotEncoder(inputCols=idx_cols, outputCols=oh_cols, dropLast=True))
        inputs = numeric + oh_cols
    else:
        inputs = numeric + idx_cols
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    fitted = Pipeline(stages=stages).fit(data.filter(F.col("split") == "train"))
    out = fitted.transform(data)
    names = list(numeric)
    labels = fitted.stages[0].labelsArray
    for c, labs in zip(categorical, labels):
        if encoding == "onehot":
            names += [f"{c}={v}" for v in labs]
        else:
            names.append(c)
    return out, names


def categorical_and_numeric(table: DataFrame, exclude: tuple[str, ...] = tuple(KEYS)) -> tuple[list[str], list[str]]:
    """Split a feature table's columns by type: text is categorical, the rest numeric."""
    cat, num = [], []
    for f in table.schema.fields:
        if f.name in exclude:
            continue
        (cat if f.dataType.simpleString() == "string" else num).append(f.name)
    return cat, num


def prepare_features(spark: SparkSession, data_dir: str, encoding: str = "onehot", scale: bool = True) -> DataFrame:
    """The model-ready matrix of the final feature table: one vector per eligible stay."""
    from staysight.plans.features import final_features

    table = stored(final_features(stored(eligible_with_split(spark, data_dir))))
    cat, num = categorical_and_numeric(table)
    matrix, names = prepare_matrix(table, cat, num, encoding=encoding, scale=scale)
    return matrix.select("encounter_id", "split", "label", "features", F.lit(len(names)).alias("feature_slots"))
