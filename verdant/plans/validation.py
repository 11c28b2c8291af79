"""Train/test validation of the stratified split of labelled specimens."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.hashing import uniform
from verdant.functions.text import base_form
from verdant.operators import association as A
from verdant.operators.distribution import distances_from_counts, finite
from verdant.operators.integrity import as_text, label_power
from verdant.operators.splits import stratified_split as _stratified_split
from verdant.plans.integrity import CATEGORY_TEXT, POWER_CATEGORIES, power_values
from verdant.session import spread
from verdant.sources.tables import MEASUREMENTS, specimens

MIX_COLUMNS = [*MEASUREMENTS, "habitat", "soil_ph", "station_code", "collector", "target"]
SUITE = "train_test_validation"
#: columns whose value counts feed the checks of the suite
COUNTED = ["target", "specimen_id", "collected_at", *MEASUREMENTS, *CATEGORY_TEXT]


def labelled_rows(df: DataFrame) -> DataFrame:
    """Distinct labelled deliveries; rows equal in (specimen_id, ingested_at) are copies."""
    labelled = df.where(F.col("target").isNotNull())
    return spread(labelled, "specimen_id", "ingested_at").dropDuplicates(["specimen_id", "ingested_at"])


def split_rows(df: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """All specimen columns of the distinct labelled rows plus ``split``."""
    return _stratified_split(labelled_rows(df), "target", ["specimen_id", "ingested_at"], test_fraction, seed)


def specimen_split(spark: SparkSession, folder: str) -> DataFrame:
    """The stratified split of the labelled specimen rows, all columns kept."""
    return split_rows(specimens(spark, folder))


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Keys, label and side of the seeded stratified 80/20 split."""
    return specimen_split(spark, folder).select("specimen_id", "ingested_at", "target", "split")


def _status(cond) -> F.Column:
    return F.when(cond, F.lit("fail")).otherwise(F.lit("pass"))


def side_counts(split: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, n_train, n_test)``: rows of each side per distinct value, given as text."""
    return (split.select("split", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(split, c).alias("value")) for c in columns])).alias("_kv"))
        .groupBy("_kv.column_name", "_kv.value").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                                     F.count_if(F.col("split") == "test").alias("n_test")))


def _only_test() -> F.Column:
    return (F.col("n_train") == 0) & (F.col("n_test") > 0)


def size_comparison_of(counts: DataFrame, min_ratio: float = 0.01) -> DataFrame:
    """Test rows over train rows; a tiny test side fails."""
    s = counts.where(F.col("column_name") == "target").agg(
        F.coalesce(F.sum("n_train"), F.lit(0)).alias("train_rows"), F.coalesce(F.sum("n_test"), F.lit(0)).alias("test_rows"))
    ratio = F.try_divide(F.col("test_rows").cast("double"), F.col("train_rows"))
    return s.select(F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"), ratio.alias("ratio"),
                    _status(ratio.isNull() | (ratio <= min_ratio)).alias("status"))


def new_labels_of(counts: DataFrame) -> DataFrame:
    """Labels seen in test rows but never in train rows."""
    s = counts.where(F.col("column_name") == "target").agg(
        F.count_if(_only_test()).alias("n_new_labels"),
        F.array_sort(F.collect_list(F.when(_only_test(), F.col("value").cast("int")))).alias("new_labels"),
        F.sum(F.when(_only_test(), F.col("n_test")).otherwise(0)).alias("_rows"), F.sum("n_test").alias("_test"))
    return s.select(F.col("n_new_labels").cast("bigint"), "new_labels",
                    F.try_divide(F.col("_rows").cast("double"), F.col("_test")).alias("share_test_rows"),
                    _status(F.col("n_new_labels") > 0).alias("status"))


def _names(counts: DataFrame, columns: list[str]) -> DataFrame:
    return counts.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")


def new_categories_of(counts: DataFrame, columns: list[str] = CATEGORY_TEXT) -> DataFrame:
    """Category values of test rows absent from train rows."""
    new = _only_test() & F.col("value").isNotNull()
    s = counts.groupBy("column_name").agg(F.count_if(new).alias("n_new_categories"), F.sum("n_test").alias("_test"),
                                          F.sum(F.when(new, F.col("n_test")).otherwise(0)).alias("_rows"))
    share = F.try_divide(F.col("_rows").cast("double"), F.col("_test"))
    return _names(counts, columns).join(s, "column_name", "left").select(
        "column_name", F.coalesce("n_new_categories", F.lit(0)).cast("bigint").alias("n_new_categories"),
        share.alias("share_test_rows"), _status(share > 0).alias("status"))


def string_mismatch_comparison_of(counts: DataFrame, columns: list[str] = CATEGORY_TEXT) -> DataFrame:
    """Test-only spellings of base forms known from train."""
    per = (counts.where(F.col("column_name").isin(*columns) & F.col("value").isNotNull())
           .withColumn("_base", base_form(F.col("value"))).where(F.col("_base") != ""))
    known = per.where(F.col("n_train") > 0).select("column_name", "_base").distinct()
    s = (per.where(_only_test()).join(known, ["column_name", "_base"], "left_semi")
         .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_new_variants"), F.sum("n_test").alias("n_test_rows")))
    n = F.coalesce("n_new_variants", F.lit(0)).cast("bigint")
    return _names(counts, columns).join(s, "column_name", "left").select(
        "column_name", n.alias("n_new_variants"), F.coalesce("n_test_rows", F.lit(0)).cast("bigint").alias("n_test_rows"),
        _status(n > 0).alias("status"))


def _shared_values(counts: DataFrame, column: str, name: str) -> DataFrame:
    """Test rows with a value in ``column``, and those of them whose value also occurs in train rows."""
    s = counts.where((F.col("column_name") == column) & F.col("value").isNotNull()).agg(
        F.coalesce(F.sum("n_test"), F.lit(0)).alias("n_test"),
        F.coalesce(F.sum(F.when(F.col("n_train") > 0, F.col("n_test"))), F.lit(0)).alias(name))
    share = F.try_divide(F.col(name).cast("double"), F.col("n_test"))
    return s.select(F.col("n_test").cast("bigint"), F.col(name).cast("bigint"), share.alias("share"),
                    _status(share > 0).alias("status"))


def date_leakage_duplicates_of(counts: DataFrame) -> DataFrame:
    """Test rows sharing an exact collection time with a train row."""
    return _shared_values(counts, "collected_at", "n_shared")


def index_leakage_of(counts: DataFrame) -> DataFrame:
    """Test rows of specimens that also have a train row."""
    return _shared_values(counts, "specimen_id", "n_leaked")


def date_leakage_overlap_of(split: DataFrame) -> DataFrame:
    """Test rows collected before the latest train row."""
    timed = split.where(F.col("collected_at").isNotNull())
    mx = timed.where(F.col("split") == "train").agg(F.max("collected_at").alias("max_train_time")).first()[0]
    test = timed.where(F.col("split") == "test")
    s = test.agg(F.count(F.lit(1)).alias("n_test"),
                 F.count_if(F.col("collected_at") < F.lit(mx)).alias("n_earlier") if mx is not None
                 else F.lit(0).alias("n_earlier"))
    share = F.try_divide(F.col("n_earlier").cast("double"), F.col("n_test"))
    return s.select(F.lit(mx).cast("timestamp").alias("max_train_time"), F.col("n_test").cast("bigint"),
                    F.col("n_earlier").cast("bigint"), share.alias("share"), _status(share > 0).alias("status"))


def samples_mix_of(split: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Test rows equal to a train row in every feature and the label."""
    train = (split.where(F.col("split") == "train").select(*[F.col(c).alias(f"_t_{c}") for c in MIX_COLUMNS])
             .distinct().withColumn("_hit", F.lit(True)))
    # identical test rows are counted once before the join, so repeated rows cannot skew it
    test = split.where(F.col("split") == "test").groupBy(*MIX_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    cond = [test[c].eqNullSafe(train[f"_t_{c}"]) for c in MIX_COLUMNS]
    s = (test.join(train, cond, "left")
         .agg(F.sum("_n").alias("n_test"), F.sum(F.when(F.col("_hit").isNotNull(), F.col("_n"))).alias("n_mixed")))
    s = s.select(F.coalesce("n_test", F.lit(0)).alias("n_test"), F.coalesce("n_mixed", F.lit(0)).alias("n_mixed"))
    share = F.try_divide(F.col("n_mixed").cast("double"), F.col("n_test"))
    return s.select(F.col("n_test").cast("bigint"), F.col("n_mixed").cast("bigint"), share.alias("share"),
                    F.when(share > threshold, "fail").otherwise("pass").alias("status"))


def feature_label_power_change_of(split: DataFrame) -> DataFrame:
    """Label power of each feature on each side and its change."""
    # each side has bins of its own range
    sides = [power_values(split.where(F.col("split") == side), ["split"]) for side in ("train", "test")]
    power = label_power(sides[0].unionByName(sides[1]), "target", F.col("_fold"), ["split"])
    out = power.groupBy("feature").agg(*[F.max(F.when(F.col("split") == side, F.col("power"))).alias(f"{side}_power")
                                         for side in ("train", "test")])
    out = out.withColumn("difference", F.col("train_power") - F.col("test_power"))
    return out.select("feature", "train_power", "test_power", "difference",
                      _status((F.abs(F.col("difference")) >= 0.2) | (F.col("train_power") >= 0.7)).alias("status"))


def _side_association(counts: DataFrame, columns: list[str]) -> DataFrame:
    """Cramer's V between the side and each of ``columns``."""
    cells = counts.where(F.col("column_name").isin(*columns)).select(
        F.lit("split").alias("column_a"), F.col("column_name").alias("column_b"), F.col("value").alias("b"),
        F.explode(F.array(F.struct(F.lit("train").alias("a"), F.col("n_train").alias("n")),
                          F.struct(F.lit("test").alias("a"), F.col("n_test").alias("n")))).alias("_s"))
    return A.cramers_v(cells.select("column_a", "column_b", "b", "_s.*").where(F.col("n") > 0), [])


def feature_drift_of(counts: DataFrame, threshold: float = 0.2) -> DataFrame:
    """KS statistic or Cramer's V of each feature between the sides of a split."""
    numbers = counts.where(F.col("column_name").isin(*MEASUREMENTS)).select(
        F.col("column_name").alias("feature"), F.col("value").cast("double").alias("value"),
        F.col("n_train").alias("nb"), F.col("n_test").alias("nc")).where(finite(F.col("value")))
    ks = distances_from_counts(numbers, ["feature"]).select(
        "feature", F.lit("ks").alias("method"), F.col("statistic").alias("value"))
    cv = _side_association(counts, POWER_CATEGORIES).select(
        F.col("column_b").alias("feature"), F.lit("cramers_v").alias("method"), "value")
    out = ks.unionByName(cv)
    return out.withColumn("status", F.when(F.col("value") >= threshold, "fail").otherwise("pass"))


def label_drift_of(counts: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Cramer's V of side against label."""
    return _side_association(counts, ["target"]).select(
        "value", F.when(F.col("value") >= threshold, "fail").otherwise("pass").alias("status"))


def multivariate_drift_of(split: DataFrame, threshold: float = 0.25, holdout: float = 0.3,
                          seed: int = 42) -> DataFrame:
    """Train a shallow boosted model to tell train from test rows; score held-out AUC."""
    spark = split.sparkSession
    data = split.withColumn("label", (F.col("split") == "test").cast("double"))
    for c in MEASUREMENTS:
        data = data.withColumn(c, F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(-1.0)).otherwise(F.col(c)))
    data = data.withColumn("_u", uniform("holdout", F.col("specimen_id"), F.unix_micros("ingested_at"), seed=seed))
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_ix", handleInvalid="keep") for c in POWER_CATEGORIES]
    fit_rows = data.where(F.col("_u") >= holdout)
    held = data.where(F.col("_u") < holdout)
    idx_model = Pipeline(stages=indexers).fit(fit_rows)
    assembler = VectorAssembler(inputCols=[*MEASUREMENTS, *[f"_{c}_ix" for c in POWER_CATEGORIES]],
                                outputCol="features", handleInvalid="keep")
    categories = max(len(stage.labels) + 1 for stage in idx_model.stages)
    gbt = GBTClassifier(maxDepth=2, maxIter=10, seed=seed, maxBins=max(32, categories))
    model = Pipeline(stages=[assembler, gbt]).fit(idx_model.transform(fit_rows))
    scored = model.transform(idx_model.transform(held))
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    score = max(2 * auc - 1, 0.0)
    return spark.createDataFrame([(float(auc), float(score), "fail" if score >= threshold else "pass")],
                                 "auc double, drift_score double, status string")


def _query(fn, columns: list[str] | None = None):
    """The check as a query on the specimen split, or on the value counts of ``columns`` in it."""
    def run(spark: SparkSession, folder: str) -> DataFrame:
        split = specimen_split(spark, folder)
        return fn(side_counts(split, columns) if columns else split)
    run.__name__ = fn.__name__.removesuffix("_of")
    run.__doc__ = fn.__doc__
    return run


size_comparison = _query(size_comparison_of, ["target"])
new_labels = _query(new_labels_of, ["target"])
new_categories = _query(new_categories_of, CATEGORY_TEXT)
string_mismatch_comparison = _query(string_mismatch_comparison_of, CATEGORY_TEXT)
date_leakage_duplicates = _query(date_leakage_duplicates_of, ["collected_at"])
date_leakage_overlap = _query(date_leakage_overlap_of)
index_leakage = _query(index_leakage_of, ["specimen_id"])
samples_mix = _query(samples_mix_of)
feature_label_power_change = _query(feature_label_power_change_of)
feature_drift = _query(feature_drift_of, [*MEASUREMENTS, *POWER_CATEGORIES])
label_drift = _query(label_drift_of, ["target"])
multivariate_drift = _query(multivariate_drift_of)
