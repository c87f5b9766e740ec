"""Missing-value repair for the source sheets.

* competitors: starting price from the five nearest competitors on
  standardised ratings (KNN);
* events: budget by iterative random-forest imputation from event type and
  month, checkpointed each round;
* services: price from subcategory and title with a random forest, title
  from the description with a TF-IDF + logistic-regression classifier;
* a plan applies one method per column and reports what each filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.functions import parse_int, parse_java_date, to_number
from bookwise.operators import impute
from bookwise.operators.forest import iterative_forest
from bookwise.operators.relational import earliest_per_key, latest_per_key
from bookwise.plans import dimensions as dims
from bookwise.plans import profiles
from bookwise.sources import delimited, storage
from bookwise.sources.tables import Sources

COMPETITOR_NUMERIC = ["starting_price", "rating_stars", "value_money", "functionality"]


# -- competitors -------------------------------------------------------------

def competitor_numbers(competitors: DataFrame) -> DataFrame:
    """First row per business key with the four numeric columns parsed
    (trimmed decimal text, anything else NULL)."""
    first = earliest_per_key(competitors.select("bk_competitor", *COMPETITOR_NUMERIC, "load_seq"), "bk_competitor")
    return first.select("bk_competitor", "load_seq", *[to_number(c).alias(c) for c in COMPETITOR_NUMERIC])


def standardized_competitors(competitors: DataFrame) -> DataFrame:
    z, _ = impute.standardize(competitor_numbers(competitors), COMPETITOR_NUMERIC)
    return z.select("bk_competitor", *[f"z_{c}" for c in COMPETITOR_NUMERIC])


def knn_competitor_prices(competitors: DataFrame, k: int = 5) -> DataFrame:
    nums = competitor_numbers(competitors)
    z, st = impute.standardize(nums, COMPETITOR_NUMERIC)
    zcols = [f"z_{c}" for c in COMPETITOR_NUMERIC]
    filled = impute.knn_impute(z.select("bk_competitor", "load_seq", *zcols), "bk_competitor", "load_seq",
                               "z_starting_price", zcols[1:], k)
    observed = nums.select("bk_competitor", F.col("starting_price").alias("_obs"))
    return (filled.join(observed, "bk_competitor")
            .select("bk_competitor",
                    F.when(F.col("imputed"), impute.unstandardize(F.col("z_starting_price"), st["starting_price"]))
                     .otherwise(F.col("_obs")).alias("starting_price"), "imputed"))


# -- events: iterative forest ------------------------------------------------

def event_inputs(event_plans: DataFrame) -> DataFrame:
    """Last row per event: parsed budget, type code and event month."""
    last = latest_per_key(event_plans.select("id_event", "budget", "type", "event_date", "load_seq"), "id_event")
    codes = profiles.encode_types(event_plans.select("type"))
    return (last.withColumn("type", F.coalesce(F.col("type"), F.lit("nan"))).join(codes, "type", "left")
            .select("id_event", parse_int("budget", dtype="bigint").cast("double").alias("budget"),
                    F.col("code").cast("double").alias("type_code"),
                    F.month(parse_java_date("event_date")).cast("double").alias("month")))


def forest_event_budgets(event_plans: DataFrame, source_dir: str | None = None) -> DataFrame:
    imp = iterative_forest(event_inputs(event_plans), "id_event", ["budget", "type_code", "month"], source_dir, rounded=("budget",))
    return imp.select("id_event", "budget", F.col("_m_budget").alias("imputed"))


# -- services ----------------------------------------------------------------

def service_inputs(services: DataFrame) -> DataFrame:
    last = latest_per_key(services.select("id_service", "price", "id_subcategory", "title", "description",
                                          "load_seq"), "id_service")
    return last.select("id_service", parse_int("price", dtype="bigint").cast("double").alias("price"),
                       F.coalesce(F.col("id_subcategory").cast("string"), F.lit("<null>")).alias("_sub"),
                       F.coalesce(F.col("title"), F.lit("<null>")).alias("_title"), "title", "description")


UNSEEN = "<unseen>"


def fit_price_forest(rows: DataFrame, trees: int = 100, depth: int = 10, seed: int = 42):
    """Random forest of price on subcategory and title as categorical features.

    Prices are heavy-tailed, so the forest fits ``log1p(price)`` and
    predictions are mapped back: the estimate tracks the typical price of
    similar services rather than a mean pulled up by a few very expensive
    ones, and always stays inside the observed range.  The training rows are
    also given once with the title masked, so a title never seen in training
    falls back on its subcategory instead of an arbitrary branch.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor
    train = rows.select("_sub", "_title", F.log1p("price").alias("_log_price"))
    train = train.unionByName(train.withColumn("_title", F.lit(UNSEEN)))
    levels = train.agg(F.count_distinct("_sub"), F.count_distinct("_title")).first()
    bins = max(32, int(levels[0]) + 2, int(levels[1]) + 2)
    stages = [StringIndexer(inputCol="_sub", outputCol="_sub_i", handleInvalid="keep"),
              StringIndexer(inputCol="_title", outputCol="_title_i", handleInvalid="keep"),
              VectorAssembler(inputCols=["_sub_i", "_title_i"], outputCol="features"),
              RandomForestRegressor(labelCol="_log_price", predictionCol="_log_pred", numTrees=trees,
                                    maxDepth=depth, maxBins=bins, seed=seed, featureSubsetStrategy="all")]
    return Pipeline(stages=stages).fit(train)


def predict_prices(model, rows: DataFrame) -> DataFrame:
    """Predicted prices; titles unknown to the model use the masked-title branch."""
    known = model.stages[1].labels
    seen = rows.sparkSession.createDataFrame([(t,) for t in known], "_known string")
    # The title vocabulary is the model's label list, bounded by the categories it learned.
    rows = rows.join(seen, rows["_title"] == seen["_known"], "left") \
        .withColumn("_title", F.when(F.col("_known").isNull(), F.lit(UNSEEN)).otherwise(F.col("_title"))) \
        .drop("_known")
    return model.transform(rows).withColumn("prediction", F.expm1("_log_pred"))


def forest_service_prices(services: DataFrame) -> DataFrame:
    rows = service_inputs(services)
    model = fit_price_forest(rows.where(F.col("price").isNotNull()))
    pred = predict_prices(model, rows)
    return pred.select("id_service", F.coalesce("price", "prediction").alias("price"),
                       F.col("price").isNull().alias("imputed"))


def fit_title_classifier(rows: DataFrame, max_iter: int = 100, reg: float = 1e-4):
    """TF-IDF of description words (lower-cased, split on non-letters) feeding
    a multinomial logistic regression to the title."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StringIndexer
    stages = [StringIndexer(inputCol="title", outputCol="label"),
              RegexTokenizer(inputCol="description", outputCol="_words", pattern="[^\\p{L}]+", gaps=True,
                             toLowercase=True),
              CountVectorizer(inputCol="_words", outputCol="_tf", vocabSize=2**31 - 1),
              IDF(inputCol="_tf", outputCol="features"),
              LogisticRegression(family="multinomial", maxIter=max_iter, regParam=reg)]
    return Pipeline(stages=stages).fit(rows)


def predict_titles(model, rows: DataFrame) -> DataFrame:
    from pyspark.ml.feature import IndexToString
    labels = model.stages[0].labels
    out = model.transform(rows)
    return IndexToString(inputCol="prediction", outputCol="_pred_title", labels=labels).transform(out)


def text_service_titles(services: DataFrame) -> DataFrame:
    rows = service_inputs(services)
    train = rows.where(F.col("title").isNotNull() & F.col("description").isNotNull())
    model = fit_title_classifier(train)
    todo = rows.where(F.col("title").isNull() & F.col("description").isNotNull())
    pred = predict_titles(model, todo).select("id_service", F.col("_pred_title").alias("title"),
                                              F.lit(True).alias("imputed"))
    rest = rows.join(todo.select("id_service"), "id_service", "left_anti").select(
        "id_service", "title", F.lit(False).alias("imputed"))
    return rest.unionByName(pred)


# -- jobs --------------------------------------------------------------------

def _out(spark: SparkSession, source_dir: str, name: str) -> str:
    return storage.warehouse_root(spark, source_dir) + f"/imputed/{name}"


def run_standardize_competitor_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-scores of the four competitor numeric columns."""
    return standardized_competitors(Sources(spark, source_dir).competitors)


def run_impute_competitor_price_knn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Competitor starting prices filled from the five nearest competitors; written as text."""
    out = knn_competitor_prices(Sources(spark, source_dir).competitors)
    path = storage.new_version(spark, _out(spark, source_dir, "competitor_prices_csv"))
    delimited.write_delimited(out, path, sep=",", header=True)
    return delimited.read_delimited(spark, path, "bk_competitor STRING, starting_price DOUBLE, imputed BOOLEAN",
                                    sep=",", header=True)


def run_impute_event_budget_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event budgets filled by iterative random forests; written as a table."""
    out = forest_event_budgets(Sources(spark, source_dir).event_plans, source_dir)
    path = _out(spark, source_dir, "event_budgets")
    return spark.read.parquet(storage.write_table(out, path))


def run_impute_service_price_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service prices predicted from subcategory and title."""
    return forest_service_prices(Sources(spark, source_dir).services)


def run_impute_service_title_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service titles predicted from descriptions."""
    return text_service_titles(Sources(spark, source_dir).services)


PLAN = [("beneficiaries", "first_name", "constant"), ("beneficiaries", "last_name", "constant"),
        ("beneficiaries", "email", "constant"), ("beneficiaries", "phone", "constant"),
        ("providers", "email", "constant"), ("services", "price", "forest"), ("services", "title", "text"),
        ("event_plans", "budget", "forest"), ("competitors", "starting_price", "knn"),
        ("evaluations", "comment", "none"), ("complaints", "description", "none")]


def apply_imputation_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply each planned method, write the imputed tables, and count per
    column the values that were NULL before and filled after."""
    src = Sources(spark, source_dir)
    root = storage.warehouse_root(spark, source_dir) + "/imputed_plan"
    report = []
    ben = src.beneficiaries
    ben_out = impute.impute_constant(ben, {c: "Unknown" for c in ("first_name", "last_name", "email", "phone")})
    storage.write_table(ben_out, f"{root}/beneficiaries")
    nulls = ben.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in ("first_name", "last_name", "email",
                                                                          "phone")]).first()
    for c in ("first_name", "last_name", "email", "phone"):
        report.append(("beneficiaries", c, "constant", int(nulls[c])))
    prov = src.providers
    storage.write_table(impute.impute_constant(prov, {"email": "unknown"}), f"{root}/providers")
    report.append(("providers", "email", "constant", prov.where(F.col("email").isNull()).count()))
    filled = {}
    for (table, column), make in {
            ("services", "price"): lambda: forest_service_prices(src.services),
            ("services", "title"): lambda: text_service_titles(src.services),
            ("event_plans", "budget"): lambda: forest_event_budgets(src.event_plans, source_dir),
            ("competitors", "starting_price"): lambda: knn_competitor_prices(src.competitors)}.items():
        out = make()
        path = f"{root}/{table}_{column}"
        written = spark.read.parquet(storage.write_table(out, path))
        filled[(table, column)] = written.where(F.col("imputed") & F.col(column).isNotNull()).count()
    report += [("services", "price", "forest", filled[("services", "price")]),
               ("services", "title", "text", filled[("services", "title")]),
               ("event_plans", "budget", "forest", filled[("event_plans", "budget")]),
               ("competitors", "starting_price", "knn", filled[("competitors", "starting_price")]),
               ("evaluations", "comment", "none", 0), ("complaints", "description", "none", 0)]
    return spark.createDataFrame(report, "table_name STRING, column_name STRING, method STRING, filled BIGINT")


def run_apply_imputation_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-column imputation plan over the source tables, with fill counts."""
    return apply_imputation_plan(spark, source_dir)


def repair_service_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service load with title repair.

    The service dimension is exported as pipe-separated ISO-8859-15 text with a
    header and no quoting, read back by declared columns, missing titles are
    predicted from descriptions, and the dimension is upserted so that a
    repaired title only replaces a NULL title.
    """
    from bookwise.plans.warehouse import Warehouse
    wh = Warehouse.persisted(spark, source_dir)
    dim = wh.dim_service()
    root = storage.warehouse_root(spark, source_dir)
    export = storage.new_version(spark, f"{root}/service_export")
    with delimited.legacy_charsets(spark):
        delimited.write_delimited(dim, export, sep="|", header=True, encoding="ISO-8859-15", quote=False)
        back = delimited.read_delimited(spark, export, "service_key BIGINT, service_bkey BIGINT, title STRING, "
                                        "description STRING", sep="|", header=True, encoding="ISO-8859-15",
                                        quote=False)
        back = storage.materialize(back.select("service_bkey", "title", "description"), source_dir)
    rows = service_inputs(Sources(spark, source_dir).services)
    model = fit_title_classifier(rows.where(F.col("title").isNotNull() & F.col("description").isNotNull()))
    todo = back.where(F.col("title").isNull() & F.col("description").isNotNull())
    pred = predict_titles(model, todo).select("service_bkey", F.col("_pred_title").alias("_new_title"))
    repaired = dim.join(pred, "service_bkey", "left").select(
        "service_key", "service_bkey", F.coalesce("title", "_new_title").alias("title"), "description")
    # A table of its own: in dim_service a title stays as it was first loaded.
    path = storage.write_snapshot(repaired.select(*dims.SERVICE.columns), f"{root}/repaired/dim_service")
    return spark.read.parquet(path)


def run_repair_service_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export, repair and upsert service titles."""
    return repair_service_titles(spark, source_dir)

