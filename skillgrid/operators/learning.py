"""Learned helpers over rating rows: predicting the suppression recommendation
and imputing missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgrid.functions.cells import count_value, normalized_code, numeric_value
from skillgrid.operators.model import _union
from skillgrid.sources.sheets import Sheets
from skillgrid.sources.storage import materialized
from skillgrid.spec import RATING_SHEETS

FEATURES = ("value", "n", "se", "value_missing", "n_missing", "se_missing", "log_n", "se_ratio")


def holdout(fraction_pct: int = 20, salt: str = "") -> F.Column:
    """Deterministic held-out flag from the row's source position (copies of a
    sheet row always fall on the same side); ``salt`` gives independent splits."""
    return F.pmod(F.xxhash64("file_id", "row_num", F.lit(salt)), F.lit(100)) < fraction_pct


def suppression_features(sheets: Sheets) -> DataFrame:
    """Rows of all rating sheets with numeric features and the 0/1 label
    (recommend_suppress 'Y' or 'N'; rows without a recommendation are kept
    with a null label so they can be scored)."""
    parts = []
    for r in RATING_SHEETS:
        df = sheets[r.sheet]
        parts.append(
            df.select(
                F.lit(r.sheet).alias("table_name"),
                "file_id",
                "row_num",
                numeric_value("data_value").alias("v"),
                count_value("n").cast("double").alias("cnt"),
                numeric_value("standard_error").alias("s"),
                F.when(F.col("recommend_suppress") == "Y", 1.0)
                .when(F.col("recommend_suppress") == "N", 0.0)
                .alias("label"),
            )
        )
    rows = _union(parts)
    return rows.select(
        "table_name",
        "file_id",
        "row_num",
        "label",
        F.coalesce("v", F.lit(0.0)).alias("value"),
        F.coalesce("cnt", F.lit(0.0)).alias("n"),
        F.coalesce("s", F.lit(0.0)).alias("se"),
        F.col("v").isNull().cast("double").alias("value_missing"),
        F.col("cnt").isNull().cast("double").alias("n_missing"),
        F.col("s").isNull().cast("double").alias("se_missing"),
        F.log1p(F.coalesce("cnt", F.lit(0.0))).alias("log_n"),
        F.coalesce(F.col("s") / F.greatest(F.abs("v"), F.lit(0.01)), F.lit(0.0)).alias("se_ratio"),
    )


def fit_suppression_model(train: DataFrame) -> PipelineModel:
    """Standardized features into a logistic regression (distributed L-BFGS)."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )
    return pipeline.fit(train)


def suppression_classifier(sheets: Sheets) -> DataFrame:
    """Train on 80% of labelled rows, report accuracy and ROC AUC on both the
    training and the held-out rows next to the majority-class baseline."""
    rows = suppression_features(sheets).where(F.col("label").isNotNull())
    # Training and scoring pass over the rows many times, so their cells are read once.
    labelled = materialized(rows.select("label", *FEATURES, holdout().alias("held_out")), "suppression")
    model = fit_suppression_model(labelled.where(~F.col("held_out")))
    scored = model.transform(labelled).withColumn("p", vector_to_array("probability")[1])
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
    out = []
    base_rate = labelled.where(~F.col("held_out")).agg(F.avg("label")).first()[0] or 0.0
    majority = 1.0 if base_rate >= 0.5 else 0.0
    for split, flag in (("train", False), ("test", True)):
        part = scored.where(F.col("held_out") == flag)
        stats = part.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("label").alias("positives"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((F.lit(majority) == F.col("label")).cast("double")).alias("baseline_accuracy"),
        ).first()
        auc = evaluator.evaluate(part) if stats["rows"] else None
        out.append(
            (split, int(stats["rows"]), int(stats["positives"] or 0), stats["accuracy"], auc, stats["baseline_accuracy"])
        )
    return sheets.spark.createDataFrame(
        out,
        "split string, rows bigint, positives bigint, accuracy double, area_under_roc double, baseline_accuracy double",
    )


def _keyed_values(sheets: Sheets) -> DataFrame:
    parts = []
    for r in RATING_SHEETS:
        parts.append(
            sheets[r.sheet].select(
                F.lit(r.sheet).alias("table_name"),
                "file_id",
                "row_num",
                normalized_code("onet_soc_code").alias("onet_soc_code"),
                F.col(r.key).alias("item_id"),
                "scale_id",
                numeric_value("data_value").alias("v"),
            )
        )
    return _union(parts)


def fit_biases(known: DataFrame, *shrinks: float, seen: F.Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Scale means plus shrunken occupation and item offsets (a baseline
    predictor): value ~ mean(scale) + b(occupation, scale) + b(item, scale).
    Each term is one grouped aggregate; offsets with few ratings shrink to 0.
    ``mu``, ``b_occ`` and ``b_item`` are arrays with a place for each of ``shrinks``, all found in the same passes.
    With ``seen`` they have twice as many: first those fitted to the rows it marks, then those fitted to all rows."""
    scale = ["table_name", "scale_id"]
    among = [F.lit(True)] if seen is None else [seen, F.lit(True)]
    fits = [(i, shrink) for i in range(len(among)) for shrink in shrinks]
    totals = [F.sum(F.when(part, F.col("v"))).alias(f"sum{i}") for i, part in enumerate(among)]
    totals += [F.count_if(part).alias(f"n{i}") for i, part in enumerate(among)]
    per_code = materialized(known.groupBy(*scale, "onet_soc_code").agg(*totals), "offsets")
    mu = materialized(  # one row per sheet and scale
        per_code.groupBy(*scale).agg(F.array(*[F.try_divide(F.sum(f"sum{i}"), F.sum(f"n{i}")) for i, _ in fits]).alias("mu")), "offsets"
    )

    def above_mean(place: int) -> F.Column:
        i = fits[place][0]
        return F.col(f"sum{i}") - F.col(f"n{i}") * F.col("mu")[place]

    b_occ = per_code.join(F.broadcast(mu), scale).select(*scale, "onet_soc_code", F.array(*[
        above_mean(place) / (F.col(f"n{i}") + shrink) for place, (i, shrink) in enumerate(fits)
    ]).alias("b_occ"))
    explained = [
        F.sum(F.when(among[i], F.coalesce(F.col("b_occ")[place], F.lit(0.0)))).alias(f"explained{place}") for place, (i, _) in enumerate(fits)
    ]
    # An occupation is once among the offsets, so that a frequent one is hashed as quickly as any other.
    per_item = known.join(b_occ.hint("shuffle_hash"), [*scale, "onet_soc_code"], "left").groupBy(*scale, "item_id").agg(*totals, *explained)
    b_item = per_item.join(F.broadcast(mu), scale).select(*scale, "item_id", F.array(*[
        (above_mean(place) - F.col(f"explained{place}")) / (F.col(f"n{i}") + shrink) for place, (i, shrink) in enumerate(fits)
    ]).alias("b_item"))
    return mu, b_occ, materialized(b_item, "offsets")


def predict_values(rows: DataFrame, mu: DataFrame, b_occ: DataFrame, b_item: DataFrame, scales: DataFrame, fits: Sequence[int] = (0,)) -> DataFrame:
    """Predicted values for each row, one for each place of ``fits`` in the offsets, clipped to its scale's bounds when listed."""
    pred = (
        rows.join(F.broadcast(mu), ["table_name", "scale_id"], "left")
        .join(b_occ, ["table_name", "scale_id", "onet_soc_code"], "left")
        .join(b_item, ["table_name", "scale_id", "item_id"], "left")
        .join(F.broadcast(scales.select("scale_id", "minimum", "maximum")), "scale_id", "left")
    )

    def clipped(i: int) -> F.Column:
        raw = F.col("mu")[i] + F.coalesce(F.col("b_occ")[i], F.lit(0.0)) + F.coalesce(F.col("b_item")[i], F.lit(0.0))
        return F.least(F.greatest(raw, F.coalesce("minimum", raw)), F.coalesce("maximum", raw))

    basis = F.concat_ws(
        "+",
        F.lit("scale"),
        F.when(F.col("b_occ").isNotNull(), F.lit("occupation")),
        F.when(F.col("b_item").isNotNull(), F.lit("item")),
    )
    values = {"imputed_value" if nth == 0 else f"imputed_value{nth}": clipped(i) for nth, i in enumerate(fits)}
    return pred.withColumns(values).withColumn("basis", F.when(F.col("mu").isNotNull(), basis)).withColumn("mu", F.col("mu")[fits[0]])


SHRINK_CHOICES = (5.0, 25.0, 100.0, 1e12)


def fit_best_biases(known: DataFrame, scales: DataFrame, choices=SHRINK_CHOICES) -> tuple[tuple[DataFrame, DataFrame, DataFrame], int]:
    """Offsets fitted to all known values, and their place for the shrinkage that has the lowest error on a
    validation share when fitted to the others (the largest choice amounts to the plain scale mean)."""
    hidden = holdout(10, salt="validation")
    offsets = fit_biases(known, *choices, seen=~hidden)
    pred = predict_values(known.where(hidden), *offsets, scales, range(len(choices)))
    names = ["imputed_value", *[f"imputed_value{i}" for i in range(1, len(choices))]]
    errors = pred.agg(*[F.avg((F.col(name) - F.col("v")) * (F.col(name) - F.col("v"))) for name in names]).first()
    measured = [(err, i) for i, err in enumerate(errors) if err is not None]
    return offsets, len(choices) + (min(measured)[1] if measured else len(choices) - 1)


def impute_missing_values(sheets: Sheets, shrink: float | None = None) -> DataFrame:
    """Fill each rating row whose value is missing (scale known) from the mean of
    its scale, its occupation's offset and its element's or task's offset, with
    the offsets' shrinkage chosen on held-out known values unless given."""
    rows = materialized(_keyed_values(sheets).where(F.col("scale_id").isNotNull()), "imputation")
    known = rows.where(F.col("v").isNotNull())
    offsets, fit = fit_best_biases(known, sheets.rating_scales) if shrink is None else (fit_biases(known, shrink), 0)
    missing = rows.where(F.col("v").isNull())
    return predict_values(missing, *offsets, sheets.rating_scales, [fit]).select(
        "table_name", "file_id", "row_num", "onet_soc_code", "item_id", "scale_id", "imputed_value", "basis"
    )


def imputation_holdout_error(sheets: Sheets, fraction_pct: int = 10) -> DataFrame:
    """Hide a deterministic share of known values, impute them, and compare the
    root-mean-square error with that of the plain scale mean."""
    rows = materialized(_keyed_values(sheets).where(F.col("scale_id").isNotNull() & F.col("v").isNotNull()), "imputation")
    hidden = holdout(fraction_pct, salt="test")
    train, test = rows.where(~hidden), rows.where(hidden)
    offsets, fit = fit_best_biases(train, sheets.rating_scales)
    pred = predict_values(test, *offsets, sheets.rating_scales, [fit])
    return pred.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("held_out"),
        F.sqrt(F.avg((F.col("imputed_value") - F.col("v")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("mu") - F.col("v")) ** 2)).alias("scale_mean_rmse"),
    )
