"""Fixed schemas of the stored tables and of the raw upload layer."""

from __future__ import annotations

from pyspark.sql import types as T

CELL = T.StructType([
    T.StructField("header", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("kind", T.StringType()),
])

SCHEMAS: dict[str, str] = {
    "yearly_intake": "id bigint, passout_year int, college string, branch string, "
                     "total_students int, created_at timestamp_ntz",
    "students": "roll_no string, name string, college string, branch string, passout_year int, "
                "gender string, tenth_pct decimal(5,2), twelfth_pct decimal(5,2), "
                "grad_cgpa decimal(4,2), phone string, email string, created_at timestamp_ntz",
    "placements": "placement_id bigint, roll_no string, company_name string, ctc_lpa decimal(6,2), "
                  "offer_type string, role string, source string, offer_date date",
    "fmml_participation": "id bigint, roll_no string, fmml_batch string, status string, "
                          "module_name string, score decimal(5,2), certificate_id string, "
                          "completion_date date",
    "khub_participation": "id bigint, roll_no string, activity_type string, club_name string, "
                          "status string, points_earned int, completion_date date, remarks string",
    "upload_history": "id bigint, passout_year int, upload_type string, file_name string, "
                      "records_added int, records_skipped int, errors string, uploaded_by bigint, "
                      "uploaded_at timestamp_ntz",
    "app_users": "id bigint, username string, full_name string",
    "upload_batches": "upload_seq bigint, file_name string, passout_year int, uploaded_by bigint, "
                      "uploaded_at timestamp_ntz",
    "sheet_rows": "upload_seq bigint, sheet_index int, sheet_name string, row_no bigint, "
                  "cells array<struct<header:string,text:string,kind:string>>",
    "intake_edits": "edit_seq bigint, action string, passout_year int, college string, "
                    "branch string, total_students int, intake_id bigint, submitted_by bigint, "
                    "submitted_at timestamp_ntz",
}

# The tables a load or a delete rewrites, in the order they are published.
DATA_TABLES = ("students", "placements", "fmml_participation", "khub_participation",
               "upload_history", "yearly_intake")


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMAS[name])


def columns_of(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]
