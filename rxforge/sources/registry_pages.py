"""Flatten raw JSON pages from a public drug registry into catalog entries.

Page bodies are parsed as variants, since a field can be a string in one product and an array in
another, and then cast to the declared schema. A value that does not match the schema becomes null
without invalidating the rest of the page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforge.operators.frames import first_per_key
from rxforge.session import checkpoint, setting
from rxforge.sources.datasets import DRUG_ATTRIBUTES

RESULTS_SCHEMA = """
    array<struct<
        openfda: struct<
            generic_name: array<string>,
            manufacturer_name: array<string>,
            pharm_class_epc: array<string>
        >,
        products: array<struct<brand_name: string, dosage_form: string, route: variant>>
    >>
"""

_END_SENTINEL = "end of the landed page"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Return each `page_no` with its parsed `results`, or with the parse error in `problem`.

    If a JSON object has duplicate keys, the last value is used. Spark allows duplicate keys only
    through a session setting, so the result is checkpointed eagerly while that setting is active.
    """
    with setting(pages.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return checkpoint(_parse_page_bodies(pages))


def _parse_page_bodies(pages: DataFrame) -> DataFrame:
    # The parser ignores trailing content after the first JSON value. To detect it, wrap the body in
    # an array with a sentinel: the body is valid only if the sentinel parses as the second element.
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_valid_json = F.try_variant_get("framed", "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )
    results = F.when(
        is_valid_json, F.try_variant_get("framed", "$[0].results", RESULTS_SCHEMA)
    )
    parse_error = (
        F.when(F.col("is_empty"), "no body")
        .when(~is_valid_json, "not valid JSON")
        .when(F.col("results").isNull(), "no results list")
    )
    return (
        pages.select(
            "page_no",
            F.col("body").isNull().alias("is_empty"),
            wrapped_json.alias("framed"),
        )
        .withColumn("results", results)
        .select("page_no", "results", parse_error.alias("problem"))
    )


def extract_catalog_entries(parsed_pages: DataFrame) -> DataFrame:
    """Return one catalog entry per brand, keeping the first product in registry order."""
    products = parsed_pages.select(
        "page_no", F.posexplode_outer("results").alias("result_no", "result")
    ).select("*", F.posexplode("result.products").alias("product_no", "product"))
    route = F.coalesce(
        F.try_variant_get("product.route", "$[0]", "variant"), "product.route"
    )
    string_cols = {
        "brand_name": F.col("product.brand_name"),
        "generic_name": F.get("result.openfda.generic_name", 0),
        "manufacturer": F.get("result.openfda.manufacturer_name", 0),
        "product_type": F.col("product.dosage_form"),
        "route": F.when(F.schema_of_variant(route) == "STRING", route.cast("string")),
        "pharm_class": F.get("result.openfda.pharm_class_epc", 0),
    }
    candidates = products.select(
        *(F.nullif(col, F.lit("")).alias(name) for name, col in string_cols.items()),
        F.struct("page_no", "result_no", "product_no").alias("place"),
    ).where(F.col("brand_name").isNotNull())
    deduplicated = first_per_key(candidates, ["brand_name"], "place")
    return deduplicated.select("brand_name", *DRUG_ATTRIBUTES, "place.page_no")


def find_unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.where(F.col("problem").isNotNull()).select("page_no", "problem")
