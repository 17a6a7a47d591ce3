"""Small inputs built by the tests. All rows are made up for the tests."""

from __future__ import annotations

RAW_SCHEMA = ("line_no bigint, diet_type string, recipe_name string, cuisine_type string, "
              "protein_g string, carbs_g string, fat_g string, extraction_day string, "
              "extraction_time string")


def edge_rows(spark):
    """Six made-up extract lines with padding, case, junk and gaps."""
    rows = [
        (1, " Keto ", "Egg Bowl", "French", "10", "0", "20", "10/16/2022", "17:20:09"),
        (2, "keto", "100% Beef_Stew", "american", "30", "4", "40", "10/16/2022", "17:20:09"),
        (3, "KETO", "Tuna BOWL", " french", "oops", "8", None, "10/16/2022", "17:20:09"),
        (5, "vegan", "Bean Soup", "indian", "8", "50", "0", "10/16/2022", "17:20:09"),
        (6, "vegan", "Tofu Wrap", "chinese", "8", "70", "10", None, None),
        (8, "paleo", "Roast", "british", None, "10", "15", "10/16/2022", "17:20:09"),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def outlier_rows(spark):
    """Made-up lines where a fused three-sigma filter keeps one row too many."""
    rows = [(i, "keto", f"r{i}", "thai", str(10 + i % 2), str(10 + i % 2), str(10 + i % 2),
             None, None) for i in range(20)]
    rows.append((20, "keto", "r20", "thai", "1000", "1000", "10", None, None))
    rows.append((21, "keto", "r21", "thai", "10", "50", "10", None, None))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def recipe_docs(spark, rows):
    return spark.createDataFrame(rows, "id string, diet_type string, recipe_name string, "
                                       "recipe_name_lower string, cuisine_type string, "
                                       "protein_g double, carbs_g double, fat_g double, "
                                       "generated_at string, source string")
