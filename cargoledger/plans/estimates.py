"""Estimates, graph grouping and learned scores over the ledger and shipments.

* approx_debtors_monthly: HyperLogLog++ distinct counts (mergeable sketches,
  so a hot company-month is combined map-side).
* charge_amount_quantiles: mergeable quantile sketches per charge code.
* line_amount_outliers: an exact lower median per group without sorting a
  whole group in one task: counts per range of amounts find the range that
  holds the median, and only that range is ranked.
* consol_shipment_groups: connected components of shipments sharing consols
  by iterative minimum-label propagation, lineage cut by checkpoints.
* charge_group_classifier: multinomial naive Bayes over description tokens,
  trained on grouped charge codes, predicting groups of ungrouped codes.
* late_posting_risk: logistic regression over document features, trained on
  documents invoiced before a cut-off and scoring the later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargoledger.functions.text import norm
from cargoledger.sources.storage import checkpoint_dir
from cargoledger.sources.tables import Tables

# Relative accuracy parameter of the quantile sketches (error about 1/accuracy).
QUANTILE_ACCURACY = 100_000
OUTLIER_FACTOR = 10
OUTLIER_MIN_LINES = 5
HLL_RELATIVE_SD = 0.01
# Steps in which amounts are counted, per factor of e.
STEPS_PER_E = 100


def approx_debtors_monthly(t: Tables) -> DataFrame:
    """Per company and invoice month: estimated distinct receivables organisations."""
    h = t.headers.where((norm("AH_Ledger") == "AR") & F.col("AH_OH").isNotNull())
    return h.groupBy("AH_GC", F.trunc(F.to_date("AH_InvoiceDate"), "month").alias("month")).agg(
        F.approx_count_distinct("AH_OH", rsd=HLL_RELATIVE_SD).cast("double").alias("approx_debtors")
    )


def charge_amount_quantiles(t: Tables) -> DataFrame:
    """Per charge code: exact line count and sketch p50 and p95 of |OS amount|."""
    x = t.lines_of("AL_AC", "AL_OSAmount").where(F.col("AL_AC").isNotNull() & F.col("AL_OSAmount").isNotNull()).select(
        "AL_AC", F.abs("AL_OSAmount").alias("_amount")
    )
    q = F.percentile_approx("_amount", [0.5, 0.95], QUANTILE_ACCURACY)
    g = x.groupBy("AL_AC").agg(F.count(F.lit(1)).alias("line_count"), q.alias("_q"))
    return g.select(
        "AL_AC", "line_count", F.col("_q")[0].cast("decimal(19,4)").alias("p50"), F.col("_q")[1].cast("decimal(19,4)").alias("p95")
    )


def exact_lower_median(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: n and the value at rank ceil(n/2) in ascending order.

    Equal values are counted first, combined map-side, so one amount that fills
    most of a group is one row. Counts per step of about one percent of the
    value, at most a few thousand per group, tell the step that holds the
    median; running counts over the distinct values of that step alone give
    the median itself."""
    counted = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count"))
    size = F.col(value).cast("double")
    counted = counted.withColumn("_step", (F.signum(size) * F.floor(F.log1p(F.abs(size)) * STEPS_PER_E)).cast("int"))

    group = Window.partitionBy(*keys)
    steps = counted.groupBy(*keys, "_step").agg(F.sum("_count").alias("_in_step")).select(
        *keys, "_step", F.sum("_in_step").over(group).alias("n"),
        (F.sum("_in_step").over(group.orderBy("_step")) - F.col("_in_step")).alias("_below"), "_in_step",
    )
    middle = F.ceil(F.col("n") / 2)
    step = steps.where((F.col("_below") < middle) & (middle <= F.col("_below") + F.col("_in_step"))).drop("_in_step")

    upto = F.col("_below") + F.sum("_count").over(group.orderBy(value))
    found = counted.join(step, [*keys, "_step"]).withColumn("_upto", upto)
    return found.where((F.col("_upto") - F.col("_count") < middle) & (middle <= F.col("_upto"))).select(
        *keys, "n", F.col(value).alias("median")
    )


def line_amount_outliers(t: Tables) -> DataFrame:
    """Current lines whose |OS amount| exceeds ten times the lower median of
    their (charge code, currency) group, in groups of at least five lines."""
    x = t.lines_of("AL_PK", "AL_AC", "AL_RX_NKTransactionCurrency", "AL_OSAmount").where(
        F.col("AL_AC").isNotNull() & F.col("AL_RX_NKTransactionCurrency").isNotNull() & F.col("AL_OSAmount").isNotNull()
    ).select("AL_PK", "AL_AC", norm("AL_RX_NKTransactionCurrency").alias("currency"), F.abs("AL_OSAmount").alias("amount"))
    med = exact_lower_median(x.select("AL_AC", "currency", "amount"), ["AL_AC", "currency"], "amount")
    med = med.where((F.col("n") >= OUTLIER_MIN_LINES) & (F.col("median") > 0))
    out = x.join(med, ["AL_AC", "currency"], "inner").where(F.col("amount") > F.col("median") * OUTLIER_FACTOR)
    return out.select(
        "AL_PK", "AL_AC", "currency", F.col("amount").cast("decimal(19,4)").alias("amount"),
        F.col("median").cast("decimal(19,4)").alias("median"),
        (F.col("amount").cast("double") / F.col("median").cast("double")).alias("ratio"),
    )


def consol_shipment_groups(t: Tables) -> DataFrame:
    """Connected components of shipments linked through a shared consol key.

    Minimum-label propagation on the shipment-consol graph: each consol takes
    the least label of its shipments (a grouped min, combined map-side for busy
    consols), each shipment the least label of its consols and then the label
    of the shipment its label names (pointer jumping, which shortens long
    chains quickly), until no label changes. Lineage is cut by reliable
    checkpoints in the session's checkpoint folder."""
    spark = t.spark
    checkpoint_dir(spark)
    edges = t.links.where(F.col("JN_JS").isNotNull() & F.col("JN_JK").isNotNull()).select("JN_JS", "JN_JK").distinct()
    nodes = t.links.where(F.col("JN_JS").isNotNull()).select("JN_JS").distinct()
    labels = nodes.select("JN_JS", F.col("JN_JS").alias("label")).checkpoint()
    while True:
        consol = edges.join(labels, "JN_JS").groupBy("JN_JK").agg(F.min("label").alias("label"))
        via = edges.join(consol, "JN_JK").groupBy("JN_JS").agg(F.min("label").alias("_via"))
        new = labels.join(via, "JN_JS", "left").select(
            "JN_JS", F.least(F.col("label"), F.coalesce(F.col("_via"), F.col("label"))).alias("label")
        )
        # Pointer jumping: a label is itself a shipment of the same component,
        # so taking that shipment's label is safe and halves label chains.
        hop = new.select(F.col("JN_JS").alias("_hop"), F.col("label").alias("_hop_label"))
        new = new.join(hop, new["label"] == hop["_hop"], "left").select(
            "JN_JS", F.least(F.col("label"), F.coalesce(F.col("_hop_label"), F.col("label"))).alias("label")
        )
        new = new.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "_old"), "JN_JS").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("JN_JS", F.col("label").alias("group_id"), "group_size")


def tokens(text: str) -> F.Column:
    """Lower-cased word tokens of a description (letters and digits of any script)."""
    return F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 1)


def train_charge_groups(lines: DataFrame, codes: DataFrame, smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes statistics from lines of grouped codes: per (group, token) the
    log-probability, and per group its log prior and unseen-token log-probability."""
    labelled = lines.join(codes.where(F.col("AC_ChargeGroup").isNotNull()), F.col("AL_AC") == F.col("AC_PK"), "inner")
    words = labelled.select(norm("AC_ChargeGroup").alias("group"), F.explode(tokens("AL_Desc")).alias("token"))
    tg = words.groupBy("group", "token").agg(F.count(F.lit(1)).alias("n"))
    vocab = tg.select("token").distinct().count()
    per_group = tg.groupBy("group").agg(F.sum("n").alias("total"))
    docs = labelled.groupBy(norm("AC_ChargeGroup").alias("group")).agg(F.count(F.lit(1)).alias("docs"))
    all_docs = docs.agg(F.sum("docs")).first()[0] or 1
    groups = per_group.join(docs, "group").select(
        "group",
        F.log(F.col("docs") / F.lit(all_docs)).alias("log_prior"),
        F.log(F.lit(smoothing) / (F.col("total") + F.lit(smoothing * vocab))).alias("log_unseen"),
        "total",
    )
    probs = tg.join(groups, "group").select(
        "group", "token", (F.log((F.col("n") + smoothing) / (F.col("total") + F.lit(smoothing * vocab)))).alias("log_p")
    )
    return probs, groups.drop("total")


def predict_charge_groups(lines: DataFrame, codes: DataFrame, probs: DataFrame, groups: DataFrame) -> DataFrame:
    """Per code: the group maximising log prior + sum of token log-probabilities
    over its lines, among groups sharing at least one token with the code."""
    x = lines.join(codes, F.col("AL_AC") == F.col("AC_PK"), "inner")
    words = x.select("AC_PK", F.explode(tokens("AL_Desc")).alias("token")).groupBy("AC_PK", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    total = words.groupBy("AC_PK").agg(F.sum("n").alias("n_tokens"))
    seen = words.join(probs, "token").join(groups.select("group", "log_unseen"), "group")
    partial = seen.groupBy("AC_PK", "group").agg(F.sum(F.col("n") * (F.col("log_p") - F.col("log_unseen"))).alias("_gain"))
    scored = partial.join(groups, "group").join(total, "AC_PK").select(
        "AC_PK", "group", (F.col("log_prior") + F.col("n_tokens") * F.col("log_unseen") + F.col("_gain")).alias("score")
    )
    w = Window.partitionBy("AC_PK").orderBy(F.col("score").desc(), F.col("group").asc())
    return scored.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def charge_descriptions(t: Tables) -> DataFrame:
    """AL_AC and AL_Desc: what quotes say of each charge code."""
    quotes = t.raw("charge_quote_line").where("CQ_AC IS NOT NULL AND CQ_Text IS NOT NULL")
    return quotes.select(F.col("CQ_AC").alias("AL_AC"), F.col("CQ_Text").alias("AL_Desc"))


def charge_group_classifier(t: Tables) -> DataFrame:
    """Predicted charge group of every charge code without one, from the wording
    of its quotes; a code without quotes is judged by its current lines."""
    quotes, lines = charge_descriptions(t), t.lines_of("AL_AC", "AL_Desc").where("AL_AC IS NOT NULL AND AL_Desc IS NOT NULL")
    used = lines.groupBy("AL_AC").agg(F.count(F.lit(1)).alias("line_count"))
    lines = quotes.unionByName(lines.join(quotes.select("AL_AC").distinct(), "AL_AC", "left_anti"))
    codes = t.charge_codes.select("AC_PK", "AC_Code", "AC_ChargeGroup")
    probs, groups = train_charge_groups(lines, codes)
    unlabelled = codes.where(F.col("AC_ChargeGroup").isNull())
    pred = predict_charge_groups(lines, unlabelled, probs, groups)
    out = unlabelled.join(pred, "AC_PK", "left").join(used, F.col("AC_PK") == F.col("AL_AC"), "left")
    return out.select(
        "AC_PK", "AC_Code", F.col("group").alias("predicted_group"), "score",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
    )


# A document is late if it is posted more than so many days after invoicing.
LATE_AFTER_DAYS = 30


def document_features(t: Tables) -> DataFrame:
    """Per ledger document: categorical codes, how it was received and queried,
    line count, log total amount, invoice month and weekday, and the late label (posted > 30 days after invoicing)."""
    h = t.headers
    lines = t.lines_of("AL_AH", "AL_OSAmount").groupBy("AL_AH").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(F.abs("AL_OSAmount")).cast("double").alias("total")
    )
    receipts = t.raw("acc_document_intake").where("AI_AH IS NOT NULL").groupBy("AI_AH").agg(
        F.min(F.struct("AI_ReceivedDate", "AI_PK", "AI_Channel", "AI_HasOrderRef", "AI_QueryCount")).alias("receipt")
    )
    x = h.join(lines, h["AH_PK"] == lines["AL_AH"], "left").join(receipts, h["AH_PK"] == receipts["AI_AH"], "left")
    waited = F.datediff("receipt.AI_ReceivedDate", "AH_InvoiceDate")
    delay = F.expr("timestampdiff(SECOND, AH_InvoiceDate, AH_PostDate) div 86400")
    return x.select(
        "AH_PK", "AH_InvoiceDate", "AH_PostDate",
        F.coalesce(norm("AH_Ledger"), F.lit("?")).alias("ledger"),
        F.coalesce(norm("AH_TransactionType"), F.lit("?")).alias("doc_type"),
        F.coalesce(norm("AH_InvoiceTerm"), F.lit("?")).alias("term"),
        F.coalesce(F.col("AH_GC").cast("string"), F.lit("?")).alias("company"),
        F.coalesce(norm("receipt.AI_Channel"), F.lit("?")).alias("channel"),
        F.coalesce(F.col("receipt.AI_HasOrderRef").cast("string"), F.lit("?")).alias("order_ref"),
        F.coalesce(F.col("receipt.AI_QueryCount"), F.lit(0)).cast("double").alias("queries"),
        F.coalesce(F.greatest(F.lit(0), F.least(waited, F.lit(LATE_AFTER_DAYS))), F.lit(0)).cast("double").alias("days_to_receipt"),
        F.coalesce(F.col("line_count"), F.lit(0)).cast("double").alias("line_count"),
        F.log1p(F.coalesce(F.col("total"), F.lit(0.0))).alias("log_total"),
        F.coalesce(F.col("AH_InvoiceTermDays"), F.lit(0)).cast("double").alias("term_days"),
        F.coalesce(F.month("AH_InvoiceDate"), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.dayofweek("AH_InvoiceDate"), F.lit(0)).cast("double").alias("weekday"),
        F.when(F.col("AH_PostDate").isNull(), None).otherwise((delay > LATE_AFTER_DAYS).cast("double")).alias("label"),
    )


def late_posting_model(train: DataFrame):
    """A fitted pipeline: one-hot codes, numeric features, logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    cats = ["ledger", "doc_type", "term", "company", "channel", "order_ref"]
    idx = StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    vec = VectorAssembler(
        inputCols=[f"{c}_v" for c in cats] + ["line_count", "log_total", "term_days", "month", "weekday", "queries", "days_to_receipt"],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr]).fit(train)


def late_posting_risk(t: Tables, measured_fraction: float = 0.2) -> DataFrame:
    """Probability that each open document, one without a post date, is posted
    more than 30 days after invoicing.

    The model learns from posted documents but the latest `measured_fraction`
    by invoice date; `measured_accuracy` is the share of those it gets right."""
    from pyspark.ml.functions import vector_to_array

    f = document_features(t)
    posted = f.where("label IS NOT NULL").withColumn("invoiced", F.unix_micros(F.col("AH_InvoiceDate").cast("timestamp")))
    cut = posted.select(F.percentile_approx("invoiced", 1 - measured_fraction, 10_000)).first()[0]
    model = late_posting_model(posted.where(F.col("invoiced") <= F.lit(cut)))
    right = (F.col("prediction") == F.col("label")).cast("double")
    accuracy = model.transform(posted.where(F.col("invoiced") > F.lit(cut))).agg(F.avg(right)).first()[0]
    return model.transform(f.where("AH_PostDate IS NULL")).select(
        "AH_PK",
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1).alias("predicted_late"),
        F.lit(accuracy).cast("double").alias("measured_accuracy"),
    )


def run_approx_debtors_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct receivables organisations per company and invoice month."""
    return approx_debtors_monthly(Tables(spark, location))


def run_charge_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Line count and sketch median and 95th percentile of amounts per charge code."""
    return charge_amount_quantiles(Tables(spark, location))


def run_line_amount_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Current lines far above the median amount of their charge code and currency."""
    return line_amount_outliers(Tables(spark, location))


def run_consol_shipment_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of shipments connected through shared consols."""
    return consol_shipment_groups(Tables(spark, location))


def run_charge_group_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Predicted charge group of every charge code without one."""
    return charge_group_classifier(Tables(spark, location))


def run_late_posting_risk(spark: SparkSession, location: str) -> DataFrame:
    """Probability that each open document is posted late."""
    return late_posting_risk(Tables(spark, location))
