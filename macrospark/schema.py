"""Column names, known CSV headers and the schemas of stored collections."""

from pyspark.sql import types as T

# The three macronutrient columns, in grams.
MACROS = ["protein_g", "carbs_g", "fat_g"]
LABELS = ["diet_type", "cuisine_type"]

# Text columns of the recipe extract (every cell arrives as raw text).
EXTRACT_TEXT_COLUMNS = [
    "diet_type", "recipe_name", "cuisine_type", "protein_g", "carbs_g", "fat_g",
    "extraction_day", "extraction_time",
]

# Header keys (stripped, lower-cased, spaces deleted) and the column each maps to.
HEADER_MAP = {
    "diet_type": "diet_type",
    "recipe_name": "recipe_name",
    "cuisine_type": "cuisine_type",
    "protein(g)": "protein_g",
    "carbs(g)": "carbs_g",
    "fat(g)": "fat_g",
    "extraction_day": "extraction_day",
    "extraction_time": "extraction_time",
}
KNOWN_COLUMNS = list(HEADER_MAP.values())

# Columns a snapshot must carry, in the order missing ones are reported.
REQUIRED_COLUMNS = ["diet_type", "cuisine_type", "protein_g", "carbs_g", "fat_g"]

DIET_DOC_COLUMNS = [
    "id", "diet_type", "avg_protein_g", "avg_carbs_g", "avg_fat_g",
    "recipe_count", "is_highest_protein", "generated_at", "source",
]
DIET_DOC_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("diet_type", T.StringType()),
    T.StructField("avg_protein_g", T.DoubleType()),
    T.StructField("avg_carbs_g", T.DoubleType()),
    T.StructField("avg_fat_g", T.DoubleType()),
    T.StructField("recipe_count", T.LongType()),
    T.StructField("is_highest_protein", T.BooleanType()),
    T.StructField("generated_at", T.StringType()),
    T.StructField("source", T.StringType()),
])

RECIPE_DOC_COLUMNS = [
    "id", "diet_type", "recipe_name", "recipe_name_lower", "cuisine_type",
    "protein_g", "carbs_g", "fat_g", "generated_at", "source",
]
RECIPE_DOC_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("diet_type", T.StringType()),
    T.StructField("recipe_name", T.StringType()),
    T.StructField("recipe_name_lower", T.StringType()),
    T.StructField("cuisine_type", T.StringType()),
    T.StructField("protein_g", T.DoubleType()),
    T.StructField("carbs_g", T.DoubleType()),
    T.StructField("fat_g", T.DoubleType()),
    T.StructField("generated_at", T.StringType()),
    T.StructField("source", T.StringType()),
])

# One row per upload notification: a whole CSV snapshot in `content`.
UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.StringType()),
])
