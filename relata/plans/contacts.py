"""Contact sheet normalisation: one row per phone (first normal form), the
inverse string aggregate, and the zip code lookup (third normal form)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import full_name
from relata.operators.constraints import flag_orphans, too_long, with_broken_rules
from relata.plans.common import contacts, staff
from relata.sources.workdir import cut, new_work_path

# Phone types a valid phone entry may have.
PHONE_TYPES = ["mobile", "home", "work"]


def split_phones(contact_rows: DataFrame) -> DataFrame:
    """One row per distinct (contact_id, phone_type, phone_no) of the phone lists.

    Lists are split at every ';'; pieces are trimmed and empty ones dropped. A
    piece is ``type:number``: both parts are trimmed and the type lower-cased;
    ``valid`` needs a known type and exactly one ':' in the piece.
    """
    pieces = contact_rows.select(
        "contact_id", "emp_id", F.explode(F.split("phones", ";")).alias("_piece")
    ).select("contact_id", "emp_id", F.trim("_piece").alias("_piece"))
    pieces = pieces.where(F.length("_piece") > 0)
    parts = F.split("_piece", ":", 2)
    return (
        pieces.select(
            "contact_id",
            "emp_id",
            F.lower(F.trim(parts.getItem(0))).alias("phone_type"),
            F.trim(F.get(parts, 1)).alias("phone_no"),
            (F.size(F.split("_piece", ":")) == 2).alias("_one_colon"),
        )
        .select(
            "contact_id",
            "emp_id",
            "phone_type",
            "phone_no",
            (F.col("phone_type").isin(PHONE_TYPES) & F.col("_one_colon")).alias("valid"),
        )
        .distinct()
    )


def split_phone_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each contact row's phone list as one row per phone."""
    return split_phones(contacts(spark, base_dir))


SPLIT_PHONE_LISTS_SQL = """
WITH p AS (SELECT contact_id, emp_id, trim(unnest(string_split(phones, ';'))) AS piece
           FROM employee_contacts WHERE phones IS NOT NULL)
SELECT DISTINCT contact_id, emp_id, lower(trim(split_part(piece, ':', 1))) AS phone_type,
       trim(substr(piece, strpos(piece, ':') + 1)) AS phone_no,
       lower(trim(split_part(piece, ':', 1))) IN ('mobile', 'home', 'work')
         AND len(string_split(piece, ':')) = 2 AS valid
FROM p WHERE piece <> ''
"""


def phone_list_per_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each employee's phones joined into one text, ordered by type then number."""
    phones = split_phones(contacts(spark, base_dir))
    entry = F.struct("phone_type", "phone_no")
    per_emp = phones.groupBy("emp_id").agg(F.array_sort(F.collect_list(entry)).alias("_phones"))
    text = F.array_join(
        F.transform("_phones", lambda p: F.concat(p["phone_type"], F.lit(": "), p["phone_no"])),
        " | ",
    )
    emps = staff(spark, base_dir).select("emp_id", full_name().alias("employee"))
    return emps.join(per_emp, "emp_id").select("emp_id", "employee", text.alias("all_phones"))


def zip_lookup(contact_rows: DataFrame) -> DataFrame:
    """Per trimmed zip code: its city and state when all rows agree, and a conflict flag."""
    z = contact_rows.select(F.trim("zip_code").alias("zip_code"), "city", "state").where(
        F.col("zip_code").isNotNull()
    )
    per_zip = z.groupBy("zip_code").agg(
        F.count_distinct(F.struct("city", "state")).alias("_variants"),
        F.first(F.struct("city", "state")).alias("_cs"),
    )
    conflicting = F.col("_variants") > 1
    return per_zip.select(
        "zip_code",
        F.when(~conflicting, F.col("_cs.city")).alias("city"),
        F.when(~conflicting, F.col("_cs.state")).alias("state"),
        conflicting.alias("conflicting"),
    )


def zip_code_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The zip code lookup table with conflicting zip codes flagged."""
    return zip_lookup(contacts(spark, base_dir))


ZIP_CODE_LOOKUP_SQL = """
WITH z AS (SELECT trim(zip_code) AS zip_code, city, state FROM employee_contacts
           WHERE zip_code IS NOT NULL),
g AS (SELECT zip_code, count(DISTINCT (city, state)) AS v, min(city) AS city, min(state) AS state
      FROM z GROUP BY zip_code)
SELECT zip_code, CASE WHEN v = 1 THEN city END AS city, CASE WHEN v = 1 THEN state END AS state,
       v > 1 AS conflicting
FROM g
"""


def contact_rule_flags(rows: DataFrame, emps: DataFrame) -> DataFrame:
    """Contact rows with ``broken_rules``: one sheet for each known employee, and no value too long."""
    per_emp = rows.groupBy("emp_id").agg(F.count(F.lit(1)).alias("_rows_per_emp"))
    flagged = flag_orphans(rows.join(per_emp, "emp_id", "left"), "emp_id", emps, "emp_id", "_fk_emp")
    return with_broken_rules(flagged, {
        "uq_emp_id": F.col("_rows_per_emp") > 1,
        "fk_emp": F.col("_fk_emp"),
        "len_city": too_long("city", 50),
        "len_zip_code": too_long(F.trim("zip_code"), 10),
    })


def load_contacts_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the contact sheet into details, phones and a zip lookup; reject broken sheets.

    A contact row is rejected when its emp_id has more than one row (the link
    to employees is one-to-one), names no employee, or a value is too long.
    Accepted rows form the details table, and the phone table and zip lookup
    are derived from them alone.
    """
    rows = contacts(spark, base_dir)
    flagged = cut(contact_rule_flags(rows, staff(spark, base_dir)).withColumn("zip_code", F.trim("zip_code")))
    accepted = flagged.where("accepted")
    detail_cols = ["contact_id", "emp_id", "city", "zip_code", "birth_date"]
    accepted.select(*detail_cols).write.parquet(new_work_path(spark, "employee_details"))
    split_phones(accepted).write.parquet(new_work_path(spark, "employee_phones"))
    zip_lookup(accepted).write.parquet(new_work_path(spark, "zip_codes"))
    flagged.where(~F.col("accepted")).select(*rows.columns, "broken_rules").write.parquet(
        new_work_path(spark, "employee_contacts_quarantine")
    )
    return flagged.select(*detail_cols, "accepted", "broken_rules")


PHONE_LIST_PER_EMPLOYEE_SQL = """
WITH p AS (SELECT contact_id, emp_id, trim(unnest(string_split(phones, ';'))) AS piece
           FROM employee_contacts WHERE phones IS NOT NULL),
ph AS (SELECT DISTINCT contact_id, emp_id, lower(trim(split_part(piece, ':', 1))) AS t,
              trim(substr(piece, strpos(piece, ':') + 1)) AS n FROM p WHERE piece <> ''),
e AS (SELECT DISTINCT emp_id, first_name, last_name FROM employees)
SELECT e.emp_id, e.first_name || ' ' || e.last_name AS employee,
       string_agg(ph.t || ': ' || ph.n, ' | ' ORDER BY ph.t, ph.n) AS all_phones
FROM e JOIN ph ON ph.emp_id = e.emp_id GROUP BY e.emp_id, e.first_name, e.last_name
"""

LOAD_CONTACTS_NORMALIZED_SQL = """
WITH c AS (SELECT c.*, count(*) OVER (PARTITION BY emp_id) AS n FROM employee_contacts c),
f AS (SELECT contact_id, emp_id, city, trim(zip_code) AS zip_code, birth_date, list_filter([
        CASE WHEN emp_id NOT IN (SELECT emp_id FROM employees) THEN 'fk_emp' END,
        CASE WHEN length(city) > 50 THEN 'len_city' END,
        CASE WHEN length(trim(zip_code)) > 10 THEN 'len_zip_code' END,
        CASE WHEN n > 1 THEN 'uq_emp_id' END], lambda x: x IS NOT NULL) AS broken FROM c)
SELECT contact_id, emp_id, city, zip_code, birth_date, len(broken) = 0 AS accepted,
       list_sort(broken) AS broken_rules FROM f
"""
