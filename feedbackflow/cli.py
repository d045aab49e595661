"""Command-line entry points for the batch and streaming jobs.

    python -m feedbackflow.cli clean-reviews   --source DIR --out DIR
    python -m feedbackflow.cli ingest-catalog  --source DIR --out DIR [--clean]
    python -m feedbackflow.cli ingest-forum    --source DIR --out DIR
    python -m feedbackflow.cli extract-cards   --source DIR --out DIR
    python -m feedbackflow.cli stream-clean-reviews --source DIR --out DIR
    python -m feedbackflow.cli refresh-reviews --source DIR --out DIR
    python -m feedbackflow.cli build-dashboard --source DIR --out DIR
    python -m feedbackflow.cli prepare-requests --source DIR --out DIR

``--source`` holds the landed tables (``<name>.parquet``); outputs are replaced, so a rerun after
a stop gives the same tables. Set ``spark.checkpoint.dir`` to shared storage on a
cluster (``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedbackflow import schemas
from feedbackflow.operators import cards as cd
from feedbackflow.operators import catalog as cat
from feedbackflow.operators import cleaning
from feedbackflow.operators.reviews import distinct_skus
from feedbackflow.plans import catalog as catalog_jobs
from feedbackflow.plans import enrichment as enrichment_jobs
from feedbackflow.plans import forum as forum_jobs
from feedbackflow.plans.reviews import refresh_cleaned_reviews
from feedbackflow.session import build_session
from feedbackflow.sources import (
    StoredTable,
    read_cleaned_csv,
    read_table,
    write_cleaned_csv,
    write_csv,
    write_parquet,
    write_raw_csv,
)


def cleaned_table(spark: SparkSession, out_dir: str) -> StoredTable:
    """The cleaned reviews under ``out_dir``; readers see the old table until a new one is whole."""
    return StoredTable(spark, os.path.join(out_dir, "reviews_cleaned"), schemas.REVIEWS_CLEANED)


def clean_reviews_job(spark: SparkSession, reviews: DataFrame, products: DataFrame,
                      out_dir: str) -> dict:
    """Store the cleaned table, then a CSV copy exported from what was stored (not recomputed), and
    return the deduplication report. The report reads only the join keys:
    rows before is a count of the joined key columns, rows after the written row count."""
    cleaned = cleaning.clean_reviews(reviews, products)
    stored = cleaned_table(spark, out_dir)
    csv_path = os.path.join(out_dir, "reviews_cleaned_csv")
    stored.replace(cleaned)
    written = stored.read()
    write_cleaned_csv(written, csv_path)
    rows_before = cleaning.duplicate_report(reviews, products).first()["rows_before"]
    rows_after = written.count()
    return {"rows_before": rows_before, "rows_after": rows_after,
            "rows_removed": rows_before - rows_after, "parquet": stored.snapshot_path(), "csv": csv_path}


def verify_cleaned_csv(spark: SparkSession, out_dir: str) -> bool:
    """True when the CSV copy reads back to exactly the Parquet rows."""
    parquet = cleaned_table(spark, out_dir).read()
    csv = read_cleaned_csv(spark, os.path.join(out_dir, "reviews_cleaned_csv"),
                           schemas.REVIEWS_CLEANED)
    return parquet.exceptAll(csv).isEmpty() and csv.exceptAll(parquet).isEmpty()


def ingest_catalog_job(spark: SparkSession, source_dir: str, out_dir: str,
                       clean: bool = False) -> dict:
    """Landed pages to raw products and reviews CSV (each skipped when empty), optionally
    followed by the cleaning job straight from the ingested rows."""
    products = catalog_jobs.ingest_catalog_products(spark, source_dir)
    products_path = os.path.join(out_dir, "products_raw.parquet")
    write_parquet(products, products_path)
    products = spark.read.schema(schemas.PRODUCTS).parquet(products_path)
    responses = cat.review_pages_for(read_table(spark, source_dir, "review_responses"),
                                     distinct_skus(products))
    reviews = cat.reviews_from_pages(responses)
    out = {"products_csv": write_raw_csv(products, os.path.join(out_dir, "products_raw_csv")),
           "reviews_csv": write_raw_csv(reviews, os.path.join(out_dir, "reviews_raw_csv"))}
    if clean:
        nulls = catalog_jobs.empty_to_null
        out["clean"] = clean_reviews_job(spark, nulls(reviews), nulls(products),
                                         os.path.join(out_dir, "cleaned"))
    return out


def ingest_forum_job(spark: SparkSession, source_dir: str, out_dir: str) -> dict:
    """Top-listing posts and comments, and the newest-posts collection, as CSV (always
    written, even when empty)."""
    write_csv(forum_jobs.ingest_forum_top_posts(spark, source_dir),
              os.path.join(out_dir, "posts_csv"))
    write_csv(forum_jobs.ingest_forum_top_comments(spark, source_dir),
              os.path.join(out_dir, "comments_csv"))
    write_csv(forum_jobs.ingest_forum_newest_posts(spark, source_dir),
              os.path.join(out_dir, "newest_posts_csv"))
    write_csv(forum_jobs.ingest_forum_newest_comments(spark, source_dir),
              os.path.join(out_dir, "newest_comments_csv"))
    return {"out": out_dir}


def extract_cards_job(spark: SparkSession, source_dir: str, out_dir: str) -> dict:
    """Complete product cards of the saved listing pages as CSV (skipped when empty)."""
    found = cd.extract_cards(read_table(spark, source_dir, "listing_html"))
    return {"cards_csv": write_raw_csv(found.select("title", "price"),
                                       os.path.join(out_dir, "cards_csv"))}


def stream_clean_reviews_job(spark: SparkSession, source_dir: str, out_dir: str) -> dict:
    """Take newly landed review files into the stored tables; rerunning with the same ``out_dir``
    resumes from the checkpoint."""
    from feedbackflow.plans.streams import stream_clean_reviews
    current = stream_clean_reviews(spark, source_dir, root=os.path.join(out_dir, "stream"))
    cleaned_table(spark, out_dir).replace(current)
    return {"out": out_dir}


def refresh_reviews_job(spark: SparkSession, source_dir: str, out_dir: str) -> dict:
    """Write the cleaned table with all landed changes in place of the stored one, and changes that
    name no review to a quarantine table. Both come from landed tables alone, so a rerun after a
    stop gives the same result."""
    write_parquet(cleaning.unusable_changes(read_table(spark, source_dir, "review_changes")),
                  os.path.join(out_dir, "review_changes_quarantine.parquet"))
    cleaned_table(spark, out_dir).replace(refresh_cleaned_reviews(spark, source_dir))
    return {"out": out_dir}


def dashboard_job(spark: SparkSession, source_dir: str, out_dir: str) -> dict:
    """Write the feedback, products and calendar tables, and check that every SKU and day of the
    feedback is found in the other two."""
    def stored(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(out_dir, f"{name}.parquet")
        write_parquet(df, path)
        return spark.read.parquet(path)

    feedback = stored("feedback", enrichment_jobs.build_feedback_dashboard(spark, source_dir))
    products = stored("products", enrichment_jobs.dashboard_products(spark, source_dir))
    days = stored("calendar", enrichment_jobs.calendar(feedback))
    lost = {"product_sku": products.select(F.col("sku").alias("product_sku")), "day": days}
    for key, table in lost.items():
        if not feedback.filter(F.col(key).isNotNull()).join(table, key, "left_anti").isEmpty():
            raise ValueError(f"feedback holds a {key} that its table lacks")
    return {"out": out_dir}


def prepare_requests_job(spark: SparkSession, source_dir: str, out_dir: str) -> dict:
    """Write the model requests as JSON lines, and the place of each review in them, by which answers
    find their reviews."""
    path = os.path.join(out_dir, "insight_requests")
    write_parquet(enrichment_jobs.prepare_insight_requests(spark, source_dir, path),
                  os.path.join(out_dir, "insight_places.parquet"))
    return {"requests": path}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, build a session and run one job."""
    parser = argparse.ArgumentParser(prog="feedbackflow")
    parser.add_argument("job", choices=["clean-reviews", "ingest-catalog", "ingest-forum",
                                        "extract-cards", "stream-clean-reviews", "refresh-reviews",
                                        "build-dashboard", "prepare-requests"])
    parser.add_argument("--source", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--clean", action="store_true")
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[])
    args = parser.parse_args(argv)
    conf = dict(c.split("=", 1) for c in args.conf)
    spark = build_session(f"feedbackflow-{args.job}", master=args.master, conf=conf)
    if args.job == "clean-reviews":
        result = clean_reviews_job(spark, read_table(spark, args.source, "reviews"),
                                   read_table(spark, args.source, "products"), args.out)
    elif args.job == "ingest-catalog":
        result = ingest_catalog_job(spark, args.source, args.out, clean=args.clean)
    elif args.job == "ingest-forum":
        result = ingest_forum_job(spark, args.source, args.out)
    elif args.job == "extract-cards":
        result = extract_cards_job(spark, args.source, args.out)
    elif args.job == "refresh-reviews":
        result = refresh_reviews_job(spark, args.source, args.out)
    elif args.job == "build-dashboard":
        result = dashboard_job(spark, args.source, args.out)
    elif args.job == "prepare-requests":
        result = prepare_requests_job(spark, args.source, args.out)
    else:
        result = stream_clean_reviews_job(spark, args.source, args.out)
    print(json.dumps(result, default=str))
    spark.stop()


if __name__ == "__main__":
    main()
