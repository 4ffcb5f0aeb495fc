"""The device-resale sales job: clean, validate, join, add customer history, split, encode, fit, score.

Stages (each a function of ``(spark, data_dir)``):

1. ``clean_product_master``: one cleaned row per SKU, first in file order.
2. ``clean_order_lines``: typed and cleaned lines; untypable rows quarantined.
3. ``build_sales_table``: lines joined to products on SKU, the product key validated.
4. ``sales_train_test_split``: customer history, price deciles, 80/20 split within deciles.
5. ``fit_sales_feature_transform``: outlier caps, medians and target encodings fitted on train.
6. ``train_sales_price_model`` / ``score_sales_test``: least squares of unit price; scoring of test rows.

Rows carry ``_src_file`` / ``_src_row`` (the order line's position in its
source file) as a stable identity, so hash-based splits are repeatable and
every stage can be recomputed after a lost executor with the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixcraft.functions.bins import bin_from_edges
from mixcraft.functions.columns import cast_columns, clean_names, col, feature_target_split, select_columns
from mixcraft.functions.dates import month_label, parse_date_strict, quarter_label, week_start_sunday, year_label
from mixcraft.functions.text import strip_ws
from mixcraft.operators import validate
from mixcraft.operators.clean import clean_strings, coalesce_columns, dedup_keep, first_and_last, latest_versions, normalize_missing
from mixcraft.operators.evaluate import flag_counts, linear_shap, regression_metrics, residual_flag, share_index
from mixcraft.operators.features import (apply_target_encoding, fit_target_encoding, load_json, medians,
                                         save_json)
from mixcraft.operators.joins import lookup_join
from mixcraft.operators.models import LinearFit, ols
from mixcraft.operators.split import kfold, sample_rows, stratified_split
from mixcraft.operators.timeseries import customer_history
from mixcraft.plans.common import output_path, read_table, scratch_path, written_once
from mixcraft.sources import schemas
from mixcraft.sources.files import DatasetCatalog
from mixcraft.sources.fingerprint import table_fingerprint as fingerprint_of

ORDER_COLUMNS = ["order_no", "invoice_no", "ledger_date", "sku", "customername", "quantity", "unit_cost",
                 "selling_cost", "unit_price", "selling_price", "exported_at"]
ORDER_DOUBLES = ["unit_cost", "selling_cost", "unit_price", "selling_price"]
PRODUCT_COLUMNS = ["sku", "inventory_id", "manufacturer", "brand", "model_family", "ext_model_family", "line",
                   "technology", "platforms", "functional_status", "condition", "ext_grade", "color",
                   "memory_size", "business_unit", "source_channel", "gp"]
ROW_ID = ["_src_file", "_src_row"]
SALES_INPUTS = ["order_lines", "product_master"]
HISTORY_ORDER = ["order_no", "invoice_no", "sku", "exported_at", "quantity"]


# ---------------------------------------------------------------------------
# Raw inputs


def raw_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger export read with its declared schema, plus the stable row identity."""
    return read_table(spark, data_dir, "order_lines", schemas.ORDER_LINES, row_id=True)


def raw_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue read with its declared all-text schema, plus each row's place: file path, then row in the file."""
    return read_table(spark, data_dir, "product_master", schemas.PRODUCT_MASTER).withColumns(
        {"_src_file": F.col("_metadata.file_path"), "_src_row": F.col("_metadata.row_index")})


# ---------------------------------------------------------------------------
# Cleaning


def clean_products(raw: DataFrame) -> DataFrame:
    """Squish every text value, coalesce the two colour and memory systems, keep the first row per SKU."""
    df = clean_strings(raw, schemas.PRODUCT_MASTER_COLUMNS)
    df = coalesce_columns(df, "color", ["color", "ext_color"])
    df = coalesce_columns(df, "memory_size", ["memory_size", "ext_memory_size"])
    df = df.select(*PRODUCT_COLUMNS, *ROW_ID)
    first = dedup_keep(df, ["sku"], [F.col("_src_file"), F.col("_src_row")], keep="first")
    return first.select(*PRODUCT_COLUMNS)


INVALID_DATE = "invalid ledger_date"
NULL_QUANTITY = "null quantity"


def order_validity(raw: DataFrame):
    """(valid condition, reason) of a raw order line."""
    parsed = parse_date_strict(col("ledger_date"))
    reason = F.when(parsed.isNull(), F.lit(INVALID_DATE)).when(col("quantity").isNull(), F.lit(NULL_QUANTITY))
    return reason.isNull(), reason


def clean_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned valid lines, quarantined raw lines with a reason), with the row identity if ``raw`` has it."""
    valid, reason = order_validity(raw)
    tagged = raw.withColumn("reason", reason)
    row_id = [c for c in ROW_ID if c in raw.columns]
    good = clean_strings(normalize_missing(tagged.filter(F.col("reason").isNull()), ORDER_DOUBLES), ["sku", "customername"])
    good = good.withColumn("ledger_date", parse_date_strict(col("ledger_date")))
    bad = tagged.filter(F.col("reason").isNotNull()).select(*ORDER_COLUMNS, "reason", *row_id)
    return good.select(*ORDER_COLUMNS, *row_id), bad


def build_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join on SKU after checking that the product side has one row per SKU."""
    validate.assert_unique_key(products, ["sku"])
    prod = products.select(*PRODUCT_COLUMNS)
    joined = lookup_join(orders.filter(F.col("sku").isNotNull()), prod, "sku")
    return joined.select(*ORDER_COLUMNS, *[c for c in PRODUCT_COLUMNS if c != "sku"], *ROW_ID)


# ---------------------------------------------------------------------------
# Registered jobs: cleaning and joining


def clean_product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the catalogue to one row per SKU and write the cleaned product table."""
    out = output_path(spark, data_dir, "clean_products")
    clean_products(raw_product_master(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and clean the export; write the cleaned orders and the quarantine of untypable rows."""
    good, bad = clean_orders(raw_order_lines(spark, data_dir))
    out = output_path(spark, data_dir, "clean_orders")
    good.write.mode("overwrite").parquet(out)
    bad.write.mode("overwrite").parquet(output_path(spark, data_dir, "clean_orders_quarantine"))
    return spark.read.parquet(out).select(*ORDER_COLUMNS)


def onboard_orders(catalog: DatasetCatalog) -> DataFrame:
    """Bring the text export ``raw/orders`` into the catalogue: clean names, types and values, one location per year.

    A number or time that can't be read stops the job; invalid lines go to
    ``quarantine/orders`` with their reason, the others to ``cleaned/orders``.
    """
    types = dict(c.split() for c in schemas.ORDER_LINES.split(", "))
    raw = cast_columns(clean_names(catalog.load("raw/orders"), {"orderno": "order_no"}), types)
    good, bad = clean_orders(raw)
    catalog.save(bad, "quarantine/orders")
    catalog.save_split(good, "cleaned/orders", "year", F.year("ledger_date"))
    return catalog.load("cleaned/orders", year="*").select(*ORDER_COLUMNS)


def sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined sales rows, with the row identity (lazy apart from the key check)."""
    good, _ = clean_orders(raw_order_lines(spark, data_dir))
    return build_sales(good, clean_products(raw_product_master(spark, data_dir)))


def _joined_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines joined to the written products, so that neither the key check nor the join recomputes these."""
    products = written_once(spark, data_dir, "clean_products", ["product_master"],
                            lambda: clean_products(raw_product_master(spark, data_dir)))
    return build_sales(clean_orders(raw_order_lines(spark, data_dir))[0], products)


def written_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined sales rows with the row identity, written once per session and state of the inputs.

    Later stages read the written table, so a lost executor recomputes from there
    rather than from the raw export.
    """
    return written_once(spark, data_dir, "sales", SALES_INPUTS, lambda: _joined_sales(spark, data_dir))


def build_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned lines to cleaned products (failing on a repeated product key) and publish the sales table."""
    out = output_path(spark, data_dir, "sales")
    _joined_sales(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).drop(*ROW_ID)


# ---------------------------------------------------------------------------
# Customer history and split


def with_history(df: DataFrame) -> DataFrame:
    return customer_history(df, "customername", "ledger_date", HISTORY_ORDER, ROW_ID)


def customer_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-purchase flag and days since the previous purchase line, per cleaned order line."""
    good, _ = clean_orders(raw_order_lines(spark, data_dir))
    h = with_history(good.filter(F.col("customername").isNotNull()))
    return h.select("order_no", "invoice_no", "sku", "exported_at", "customername", "ledger_date",
                    "first_time_customer", "days_since_last_purchase")


def price_edges(df: DataFrame, price: str = "unit_price") -> list[float]:
    """Distinct exact 0, 0.1, ..., 1 quantiles (linear interpolation) of the non-null prices."""
    from mixcraft.operators.quantiles import exact_quantiles

    probs = [i / 10 for i in range(11)]
    return sorted({v for v in exact_quantiles(df, [price], probs)[price] if v is not None})


def price_deciles(df: DataFrame, edges: list[float], price: str = "unit_price", name: str = "price_decile") -> DataFrame:
    """Decile bin 1..10 against the edges, closed on the right, equal prices sharing a bin."""
    return df.withColumn(name, bin_from_edges(col(price), F.array(*[F.lit(float(e)) for e in edges])))


def split_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows with history features, price decile and split (train/test), row identity kept.

    History uses every sales row; rows without a price, a stratum of their own, are
    dropped afterwards. Edges and split come first, as they only need the price
    and row identity of the written sales table.
    """
    sales = written_sales_table(spark, data_dir)
    d = price_deciles(sales, price_edges(sales))
    split = stratified_split(d, F.col("price_decile"), ROW_ID, test_size=0.2, seed=42, broadcast_counts=True)
    return with_history(split).filter(F.col("unit_price").isNotNull())


SPLIT_COLUMNS = ORDER_COLUMNS + [c for c in PRODUCT_COLUMNS if c != "sku"] + [
    "first_time_customer", "days_since_last_purchase", "price_decile", "split"]


def written_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split sales rows with the row identity, written once per session and state of the inputs."""
    return written_once(spark, data_dir, "sales_split", SALES_INPUTS,
                        lambda: split_sales(spark, data_dir).select(*SPLIT_COLUMNS, *ROW_ID))


def sales_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sales table 80/20 within price deciles; write features and targets per side."""
    df = written_split(spark, data_dir)
    for side in ("train", "test"):
        part = select_columns(df.filter(F.col("split") == side), [*ROW_ID, *SPLIT_COLUMNS], drop=["split"])
        features, target = feature_target_split(part, "unit_price", ROW_ID)
        features.write.mode("overwrite").parquet(output_path(spark, data_dir, f"{side}_features"))
        target.write.mode("overwrite").parquet(output_path(spark, data_dir, f"{side}_target"))
    return df.select(*SPLIT_COLUMNS)


# ---------------------------------------------------------------------------
# Feature transform

NUMERIC_FEATURES = ["quantity", "unit_cost", "first_time_customer", "days_since_last_purchase"]
TARGET_ENCODED = ["sku", "brand", "model_family", "condition", "color", "memory_size", "business_unit"]
TARGET_ENCODED_SIMILAR = ["technology", "platforms", "functional_status"]
FEATURES = ([f"med_enc_{c}" for c in NUMERIC_FEATURES] + [f"tgt_enc_{c}" for c in TARGET_ENCODED]
            + [f"tgt_enc_sim_impt_{c}" for c in TARGET_ENCODED_SIMILAR])


@dataclass
class SalesFeatureTransform:
    """Fitted outlier caps (mean +- 3 population sd), medians of capped values and target encodings."""

    bounds: dict
    medians: dict
    prior: float
    features: list
    encodings: DataFrame | None = None

    @classmethod
    def fit(cls, train: DataFrame) -> "SalesFeatureTransform":
        nums = train.select(*[col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])
        row = nums.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC_FEATURES],
                       *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC_FEATURES]).first()
        bounds = {}
        for c in NUMERIC_FEATURES:
            m, s = row[f"m_{c}"], row[f"s_{c}"]
            bounds[c] = [None, None] if m is None else [m - 3 * (s or 0.0), m + 3 * (s or 0.0)]
        med = medians(cls._clip(nums, bounds), NUMERIC_FEATURES)
        table, prior = fit_target_encoding(train, TARGET_ENCODED + TARGET_ENCODED_SIMILAR, "unit_price")
        return cls(bounds, med, prior, list(FEATURES), table)

    @staticmethod
    def _clip(df: DataFrame, bounds: dict) -> DataFrame:
        out = {}
        for c, (lo, hi) in bounds.items():
            x = col(c).cast("double")
            if lo is not None:
                x = F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)
            out[c] = x
        return df.withColumns(out)

    def transform(self, df: DataFrame) -> DataFrame:
        clipped = self._clip(df, self.bounds)
        out = clipped.withColumns({f"med_enc_{c}": F.coalesce(col(c), F.lit(self.medians[c]))
                                   if self.medians[c] is not None else col(c) for c in NUMERIC_FEATURES})
        mapping = {c: f"tgt_enc_{c}" for c in TARGET_ENCODED}
        mapping.update({c: f"tgt_enc_sim_impt_{c}" for c in TARGET_ENCODED_SIMILAR})
        return apply_target_encoding(out, self.encodings, self.prior, mapping)

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"bounds": self.bounds, "medians": self.medians, "prior": self.prior, "features": self.features}
        save_json(spark, meta, f"{path}/meta")
        save_json(spark, {"features": self.features}, f"{path}/columns")
        self.encodings.write.mode("overwrite").parquet(f"{path}/encodings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SalesFeatureTransform":
        meta = load_json(spark, f"{path}/meta")
        return cls(meta["bounds"], meta["medians"], meta["prior"], meta["features"],
                   spark.read.parquet(f"{path}/encodings"))


ENCODED_KEYS = ["order_no", "invoice_no", "exported_at", "split", "unit_price"]


def encoded_sales(spark: SparkSession, data_dir: str, save: bool = True, publish: bool = False) -> DataFrame:
    """Fit the transform on train rows, save it, and apply the saved transform to every split row.

    The returned frame keeps the row identity and ``business_unit`` for downstream reports.
    """
    split = written_split(spark, data_dir)
    fitted = SalesFeatureTransform.fit(split.filter(F.col("split") == "train"))
    path = scratch_path(spark, data_dir, "sales_feature_transform")
    if publish:
        path = output_path(spark, data_dir, "sales_feature_transform")
    if save:
        fitted.save(spark, path)
        fitted = SalesFeatureTransform.load(spark, path)
    return fitted.transform(split).select(*ENCODED_KEYS, *FEATURES, "business_unit", *ROW_ID)


def fit_sales_feature_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit caps, medians and target encodings on train rows; apply them to all rows; save the transform."""
    return encoded_sales(spark, data_dir, publish=True).select(*ENCODED_KEYS, *FEATURES)


def _encoded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_once(spark, data_dir, "sales_encoded", SALES_INPUTS, lambda: encoded_sales(spark, data_dir))


def fit_price_model(encoded: DataFrame) -> LinearFit:
    return ols(encoded.filter(F.col("split") == "train"), FEATURES, "unit_price")


def train_sales_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of unit price on the encoded training rows; the model is saved for scoring."""
    enc = _encoded_table(spark, data_dir)
    fit = fit_price_model(enc)
    fit.save(spark, output_path(spark, data_dir, "sales_price_model"))
    return spark.createDataFrame(fit.terms(), "term string, beta double")


def scored_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, LinearFit]:
    """All encoded rows with ``yhat`` from the saved model (fitting and saving it first)."""
    enc = _encoded_table(spark, data_dir)
    model_path = scratch_path(spark, data_dir, "sales_price_model")
    fit_price_model(enc).save(spark, model_path)
    model = LinearFit.load(spark, model_path)
    return enc.withColumn("yhat", model.predict_expr()), model


def score_sales_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved transform and price model to the test split and write the predictions."""
    scored, _ = scored_sales(spark, data_dir)
    out = output_path(spark, data_dir, "sales_test_scored")
    scored.filter(F.col("split") == "test").select("order_no", "invoice_no", "exported_at", *FEATURES, "yhat") \
        .write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def sales_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAPE, WMAPE, R2 and adjusted R2 of the price model on train, test and all rows."""
    scored, _ = scored_sales(spark, data_dir)
    return regression_metrics(scored, "unit_price", "yhat", "split", p=len(FEATURES))


def _flagged_test(spark: SparkSession, data_dir: str) -> DataFrame:
    scored, _ = scored_sales(spark, data_dir)
    t = scored.filter((F.col("split") == "test") & (F.col("unit_price") > 100))
    return t.withColumn("flag", residual_flag(F.col("unit_price"), F.col("yhat"), 0.3))


def sales_residual_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions more than 30% over or under the actual price (actual above 100)."""
    return flag_counts(_flagged_test(spark, data_dir), "flag")


def sales_residual_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-representation index of each business unit among over/under/within-predicted test rows."""
    return share_index(_flagged_test(spark, data_dir), "business_unit", "flag")


def sales_linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean |beta (x - train mean)| of each feature over test rows."""
    scored, model = scored_sales(spark, data_dir)
    means_row = scored.filter(F.col("split") == "train").agg(*[F.avg(f).alias(f) for f in FEATURES]).first()
    betas = dict(zip(model.features, model.coef))
    return linear_shap(scored, betas, means_row.asDict(), "split")


def sales_grid_search(spark: SparkSession, data_dir: str, num_trees: int = 500, max_depth: int = 3) -> DataFrame:
    """Two-fold cross-validated boosted-tree grid (one candidate) on the encoded training rows."""
    from mixcraft.operators.boosting import boosted_fold_scores

    enc = _encoded_table(spark, data_dir).filter(F.col("split") == "train")
    # a seed of its own: the split has drawn on the same keys already
    scores = boosted_fold_scores(kfold(enc, ROW_ID, 2, seed=7), FEATURES, "unit_price", "fold", 2, num_trees, max_depth)
    rows = [(num_trees, max_depth, fold, r2, False) for fold, r2 in enumerate(scores, start=1)]
    mean = sum(r[3] for r in rows) / len(rows)
    rows.append((num_trees, max_depth, 0, mean, True))
    return spark.createDataFrame(rows, "num_trees int, max_depth int, fold int, r2 double, is_best boolean")


# ---------------------------------------------------------------------------
# Reports over the cleaned and joined tables


def weekly_sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and average price per business unit and Sunday-starting week."""
    s = written_sales_table(spark, data_dir)
    agg = s.groupBy("business_unit", week_start_sunday(F.col("ledger_date")).alias("week_start")).agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("selling_price").alias("sales"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"))
    return agg.select("business_unit", "week_start", "units", "sales",
                      F.try_divide(F.col("sales"), F.col("units")).alias("avg_price"), "n_lines")


def period_sales_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly units and sales of cleaned lines with year, quarter and month labels."""
    good, _ = clean_orders(raw_order_lines(spark, data_dir))
    month = F.trunc(F.col("ledger_date"), "month")
    agg = good.groupBy(month.alias("__m")).agg(F.sum("quantity").cast("bigint").alias("units"),
                                               F.sum("selling_price").alias("sales"),
                                               F.count(F.lit(1)).cast("bigint").alias("n_lines"))
    m = F.col("__m")
    return agg.select(month_label(m).alias("month_label"), quarter_label(m).alias("quarter_label"),
                      year_label(m).alias("year_label"), "units", "sales", "n_lines")


def _trimmed_sku(df: DataFrame) -> DataFrame:
    return df.select(strip_ws(F.col("sku")).alias("sku"))


def orphan_sku_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose trimmed SKU has no product row, with their share and distinct SKUs."""
    lines = read_table(spark, data_dir, "order_lines")
    products = read_table(spark, data_dir, "product_master")
    return validate.orphan_summary(lines, products, strip_ws(F.col("sku")), strip_ws(F.col("sku")))


def sales_merge_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key overlap, type agreement and null keys of the SKU join, before joining."""
    lines = read_table(spark, data_dir, "order_lines")
    products = read_table(spark, data_dir, "product_master")
    return validate.merge_expectations(lines, products, "sku", "sku", how="inner",
                                       left_expr=strip_ws(F.col("sku")), right_expr=strip_ws(F.col("sku")))


def sales_merge_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of cleaned orders, cleaned products and the sales table."""
    good, _ = clean_orders(raw_order_lines(spark, data_dir))
    prods = clean_products(raw_product_master(spark, data_dir))
    merged = build_sales(good, prods)
    return validate.merge_info(good.select(*ORDER_COLUMNS), prods, merged.drop(*ROW_ID))


def duplicate_sku_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed SKUs occurring on two or more product rows."""
    return validate.duplicate_keys(_trimmed_sku(read_table(spark, data_dir, "product_master")), ["sku"])


def sku_set_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of order-minus-product, product-minus-order, union and intersection of trimmed SKUs."""
    a = _trimmed_sku(read_table(spark, data_dir, "order_lines"))
    b = _trimmed_sku(read_table(spark, data_dir, "product_master"))
    return validate.set_analysis(a, b, ["sku"])


def order_line_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost and price arithmetic (rounded half-even to whole units) and the date layout rule."""
    df = read_table(spark, data_dir, "order_lines", schemas.ORDER_LINES)

    def ok(c):
        return col(c).isNotNull() & ~F.isnan(col(c))

    q = col("quantity")
    rules = [
        validate.RowRule("cost_rule", q.isNotNull() & ok("unit_cost") & ok("selling_cost"),
                         F.bround(q * col("unit_cost"), 0) == F.bround(col("selling_cost"), 0)),
        validate.RowRule("price_rule", q.isNotNull() & ok("unit_price") & ok("selling_price"),
                         F.bround(q * col("unit_price"), 0) == F.bround(col("selling_price"), 0)),
        validate.RowRule("date_rule", col("ledger_date").isNotNull(), parse_date_strict(col("ledger_date")).isNotNull()),
    ]
    return validate.check_rules(df, rules)


def missing_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null; NaN or infinite in doubles) in every order-line column."""
    from mixcraft.operators.profile import missing_summary

    return missing_summary(read_table(spark, data_dir, "order_lines", schemas.ORDER_LINES))


def order_lines_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent content fingerprint of the whole order-line table."""
    return fingerprint_of(read_table(spark, data_dir, "order_lines", schemas.ORDER_LINES))


def order_lines_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli sample of order lines, repeatable for the same seed."""
    lines = read_table(spark, data_dir, "order_lines", schemas.ORDER_LINES).withColumns(
        {"_name": F.col("_metadata.file_name"), "_place": F.col("_metadata.row_index")})
    return sample_rows(lines, ["_name", "_place"], fraction, seed)


# ---------------------------------------------------------------------------
# Catalogue profiles (values as stored)


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_master", schemas.PRODUCT_MASTER)


def product_variable_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, distinct count and the five smallest values of every catalogue column."""
    from mixcraft.operators.profile import variable_summary

    return variable_summary(_catalogue(spark, data_dir))


def product_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of every catalogue column, with counts and shares."""
    from mixcraft.operators.profile import frequency_table

    cat = _catalogue(spark, data_dir)
    return frequency_table(cat, cat.columns, 10)


def product_categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share, level count and all tied modes of every catalogue column."""
    from mixcraft.operators.profile import categorical_profile

    cat = _catalogue(spark, data_dir)
    return categorical_profile(cat, cat.columns)


def product_duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of catalogue columns equal on every row."""
    from mixcraft.operators.profile import duplicate_columns

    return duplicate_columns(_catalogue(spark, data_dir))


def order_lines_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order lines as headed CSV and read them back with the declared schema."""
    from mixcraft.sources.files import read_csv, write_csv

    path = output_path(spark, data_dir, "order_lines_csv")
    write_csv(read_table(spark, data_dir, "order_lines", schemas.ORDER_LINES), path)
    return read_csv(spark, path, schema=schemas.ORDER_LINES)


# ---------------------------------------------------------------------------
# Ledger and customer reports


def current_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with each line once, in its latest exported version.

    A re-sent line differs only in quantity, line totals and export time, so the
    other columns identify it.
    """
    good, _ = clean_orders(raw_order_lines(spark, data_dir))
    return latest_versions(good.select(*ORDER_COLUMNS), ["exported_at", "quantity", "selling_price", "selling_cost"])


#: What a reader needs to look into a line's margin.
MARGIN_COLUMNS = ["margin", "order_no", "invoice_no", "ledger_date", "sku", "customername", "business_unit", "quantity",
                  "unit_cost", "unit_price", "exported_at"]


def margin_extremes(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The sold lines that lost the most money and those that earned the most, ``n`` of each.

    The margin is the line's price less its cost; credit lines and lines without either take no part.
    """
    sold = written_sales_table(spark, data_dir).filter("quantity > 0")
    lines = sold.withColumn("margin", F.col("selling_price") - F.col("selling_cost"))
    return first_and_last(select_columns(lines, MARGIN_COLUMNS), "margin", n)


def customer_repeat_rate(spark: SparkSession, data_dir: str, windows: tuple[int, ...] = (30, 90, 365)) -> DataFrame:
    """Share of customers with another purchase day within 30, 90 and 365 days of their first.

    Credit lines are no purchases, and further lines of the first day no repeat.
    """
    days = (sales_table(spark, data_dir).filter("customername is not null and quantity > 0")
            .select("customername", "ledger_date").distinct())
    # the second purchase day decides every window
    first = days.groupBy("customername").agg(F.min("ledger_date").alias("first"))
    second = (days.join(first, "customername").groupBy("customername")
              .agg(F.min(F.when(F.col("ledger_date") > F.col("first"), F.datediff("ledger_date", "first"))).alias("gap")))
    counts = second.agg(F.count("*").alias("customers"),
                        *[F.count_if(F.col("gap") <= w).alias(f"n{w}") for w in windows])
    rows = F.explode(F.array(*[F.struct(F.lit(w).alias("window_days"), F.col("customers"),
                                        F.col(f"n{w}").alias("repeat_customers")) for w in windows]))
    return (counts.select(rows.alias("r")).select("r.*")
            .withColumn("repeat_rate", F.try_divide("repeat_customers", "customers")))


def bivariate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every two variables of the sales table go together."""
    from mixcraft.operators.crosstabs import bivariate_tables as tables

    return tables(written_sales_table(spark, data_dir), ["quantity", "unit_cost", "unit_price", "selling_price"],
                  ["business_unit", "condition", "technology", "functional_status", "source_channel"])
