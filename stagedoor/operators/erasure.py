"""Erasing the personal data of clients who ask for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.text import folded
from stagedoor.operators.merging import IDENTITY
from stagedoor.session import ensure_checkpoint_dir

#: Age of an erased person: the largest that is valid, so that nobody is counted among young clients.
ERASED_AGE = 255

#: Per table: its key, the columns that identify a person, and what its erased rows are called.
PERSONAL = {
    "patrons": ("client_id", IDENTITY, "client"),
    "registrations": ("request_seq", IDENTITY, "sign-up"),
    "booking_requests": ("request_seq", tuple(f"client_{c}" for c in IDENTITY), "booking"),
}


def _same_person(columns: tuple[str, ...]) -> list[Column]:
    """Keys that are equal for one person: case, accents and all white space are ignored."""
    return [folded(F.regexp_replace(c, r"(?U)[\s\p{Z}]+", "")).alias(f"_{field}") for c, field in zip(columns, IDENTITY)]


def erase_clients(tables: dict[str, DataFrame], listed: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Erase the clients in ``listed`` (``client_id``) from ``patrons``, ``registrations`` and ``booking_requests``.

    A row names a listed client if name, surname and email are all the same; a null matches nothing, but
    listed ids are erased in any case.  Returns the erased rows (``table_name``, ``id`` and the smallest listed ``client_id`` of the
    person) and the three tables with neutral values in them.  Client ids stay, and with them tickets and income.
    Every erased row gets an email of its own, so that erased people aren't taken for one another later.
    """
    patrons = tables["patrons"]
    ensure_checkpoint_dir(patrons.sparkSession)
    keys = [f"_{c}" for c in IDENTITY]
    asked = patrons.join(listed.select("client_id").distinct(), "client_id", "left_semi").select("client_id", *_same_person(IDENTITY))
    people = asked.dropna().groupBy(*keys).agg(F.min("client_id").alias("_person"))
    found = []
    for name, (key, columns, _) in PERSONAL.items():
        rows = tables[name].select(F.col(key).alias("id"), *_same_person(columns))
        found.append(rows.join(people, keys).select(F.lit(name).alias("table_name"), "id", F.col("_person").alias("client_id")))
    nameless = asked.where(" OR ".join(f"{k} IS NULL" for k in keys))
    found.append(nameless.select(F.lit("patrons").alias("table_name"), F.col("client_id").alias("id"), "client_id"))
    erased = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3]).distinct().checkpoint()
    return erased, {name: _neutral(tables[name], erased.where(F.col("table_name") == name), *PERSONAL[name]) for name in PERSONAL}


def _neutral(table: DataFrame, erased: DataFrame, key: str, columns: tuple[str, ...], called: str) -> DataFrame:
    name, surname, email = columns
    neutral = {name: F.lit("erased"), surname: F.lit("erased"), email: F.concat(F.lit(f"erased-{called}-"), F.col(key))}
    if "age" in table.columns:
        neutral["age"] = F.lit(ERASED_AGE).cast(table.schema["age"].dataType)
    marked = table.join(erased.select(F.col("id").alias(key), F.lit(True).alias("_erased")), key, "left")
    return marked.withColumns({c: F.when(F.col("_erased"), value).otherwise(F.col(c)) for c, value in neutral.items()}).select(table.columns)


def _key_sql(prefix: str = "") -> str:
    return ", ".join(rf"lower(strip_accents(regexp_replace({prefix}{c}, '[\s\pZ]+', '', 'g'))) AS k{i}" for i, c in enumerate(IDENTITY))


ERASE_CLIENTS_SQL = f"""
WITH p AS (SELECT DISTINCT client_id, {_key_sql()} FROM patrons),
w AS (SELECT k0, k1, k2, min(client_id) AS person FROM p WHERE client_id % 50 = 0 GROUP BY ALL),
r AS (SELECT 'patrons' AS table_name, client_id AS id, k0, k1, k2 FROM p
      UNION ALL SELECT 'registrations', request_seq, {_key_sql()} FROM registrations
      UNION ALL SELECT 'booking_requests', request_seq, {_key_sql("client_")} FROM booking_requests)
SELECT table_name, id, person AS client_id FROM r JOIN w USING (k0, k1, k2)
UNION ALL SELECT 'patrons', client_id, client_id FROM p WHERE client_id % 50 = 0 AND (k0 IS NULL OR k1 IS NULL OR k2 IS NULL)
"""
