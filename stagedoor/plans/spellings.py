"""What reports would change if they compared text exactly.

Comparing text character by character is faster than ignoring case and accents, but splits
groups whose text was typed in several ways.  This lists every group that would fall apart.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.text import folded
from stagedoor.model import Venue
from stagedoor.plans import reports

EXACT = "UTF8_BINARY"
_ANY = Decimal("9999999999999.99")


def split_groups(exact: DataFrame, label: str, value: str) -> DataFrame:
    """Groups of ``exact`` that a comparison ignoring case and accents puts together with others.

    The values must be counts or sums, so that those of a merged group add up.
    """
    merged = Window.partitionBy(folded(label))
    return (
        exact.where(F.col(label).isNotNull())
        .select(F.col(label).alias("exact_label"), F.col(value).cast(reports.DEC15).alias("exact_value"),
                F.min(label).over(merged).alias("merged_label"), F.sum(value).over(merged).cast(reports.DEC15).alias("merged_value"),
                F.count(F.lit(1)).over(merged).alias("_spellings"))
        .where("_spellings > 1").drop("_spellings")
    )


def exact_text_report_changes(v: Venue) -> DataFrame:
    """Report, exact group and its value, and the group and value that it is merged into today.

    Covers the five reports that group by text alone: tickets and income per title, tickets and money
    spent per full name, and clients per email domain.  Income and domains aren't limited to a band or suffix.
    """
    grouped = {
        "tickets_per_show": (reports.tickets_per_show(v, EXACT), "show_name", "tickets_bought"),
        "show_income": (reports.show_income(v, -_ANY, _ANY, EXACT), "show_name", "income"),
        "tickets_per_client": (reports.tickets_per_client(v, EXACT), "client_credentials", "all_tickets_count"),
        "client_spend": (reports.client_spend(v, EXACT), "client_credentials", "money_spent"),
        "email_domain_counts": (reports.email_domain_counts(v, "", EXACT), "email_address", "people_amount"),
    }
    found = None
    for name, report in grouped.items():
        part = split_groups(*report).select(F.lit(name).alias("report_name"), "*")
        found = part if found is None else found.unionByName(part)
    return found


EXACT_TEXT_REPORT_CHANGES_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets), p AS (SELECT DISTINCT * FROM patrons),
sold AS (SELECT show_id, count(*) AS n FROM t GROUP BY show_id),
priced AS (SELECT t.*, se.hall_id, r.seat_price FROM t JOIN seats se USING (seat_id) JOIN seat_rows r ON se.row_id = r.row_id),
facts AS (
  SELECT 'tickets_per_show' AS report_name, s.show_name AS label, coalesce(sold.n, 1) AS v FROM shows s LEFT JOIN sold USING (show_id)
  UNION ALL SELECT 'show_income', s.show_name, x.seat_price FROM priced x JOIN shows s ON x.show_id = s.show_id AND x.hall_id = s.hall_id
  UNION ALL SELECT 'tickets_per_client', p.name || ' ' || p.surname, 1 FROM t JOIN p USING (client_id)
  UNION ALL SELECT 'client_spend', p.name || ' ' || p.surname, x.seat_price FROM priced x JOIN p USING (client_id)
  UNION ALL SELECT 'email_domain_counts', split_part(email, '@', -1), 1 FROM p),
exact AS (SELECT report_name, label, sum(v) AS v FROM facts WHERE label IS NOT NULL GROUP BY ALL),
merged AS (
  SELECT report_name, lower(strip_accents(label)) AS k, min(label) AS label, sum(v) AS v
  FROM exact GROUP BY ALL HAVING count(*) > 1)
SELECT e.report_name, e.label AS exact_label, CAST(e.v AS DECIMAL(15,2)) AS exact_value, m.label AS merged_label,
  CAST(m.v AS DECIMAL(15,2)) AS merged_value
FROM exact e JOIN merged m ON e.report_name = m.report_name AND lower(strip_accents(e.label)) = m.k
"""
