import unicodedata

from stagedoor import jobs
from tests.oracle import duck_rows


def test_distinct_buyers_within_five_percent(spark, sf001):
    got = {r.show_name: r.buyers_estimate for r in jobs.approx_distinct_buyers_per_title(spark, sf001).collect()}
    _, exact = duck_rows(sf001, """
        SELECT min(s.show_name), count(DISTINCT t.client_id) FROM tickets t JOIN shows s ON t.show_id = s.show_id
        WHERE t.client_id IS NOT NULL GROUP BY lower(strip_accents(s.show_name))""")
    assert len(got) == len(exact) > 0
    for name, n in exact:
        assert abs(got[name] - n) <= 0.05 * n


def test_daily_requesters_within_five_percent(spark, sf001):
    got = {r.day: r.clients_estimate for r in jobs.approx_daily_distinct_requesters(spark, sf001).collect()}
    _, exact = duck_rows(sf001, """
        SELECT CAST(requested_at AS DATE), count(DISTINCT client_id) FROM ticket_requests
        WHERE client_id IS NOT NULL GROUP BY 1""")
    assert len(got) == len(exact) > 0
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_price_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.hall_id: r for r in jobs.approx_price_quantiles_by_hall(spark, sf001).collect()}
    _, prices = duck_rows(sf001, """
        SELECT s.hall_id, r.seat_price FROM (SELECT DISTINCT * FROM tickets) t
        JOIN shows s ON t.show_id = s.show_id JOIN seats se ON t.seat_id = se.seat_id AND se.hall_id = s.hall_id
        JOIN seat_rows r ON se.row_id = r.row_id""")
    per_hall = {}
    for hall, price in prices:
        per_hall.setdefault(hall, []).append(price)
    assert set(got) == set(per_hall)
    for hall, values in per_hall.items():
        values.sort()
        n = len(values)
        row = got[hall]
        assert row.tickets == n
        for q, p in ((0.5, row.p50), (0.9, row.p90)):
            lo = sum(1 for x in values if x < p)
            hi = sum(1 for x in values if x <= p)
            assert p in values
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_meet_bounds(spark, sf001):
    got = {r.show_id: r.requests_estimate for r in jobs.heavy_hitter_shows(spark, sf001).collect()}
    _, exact = duck_rows(sf001, """
        SELECT show_id, count(DISTINCT request_seq) FROM ticket_requests GROUP BY show_id""")
    total = sum(n for _, n in exact)
    counts = dict(exact)
    assert got
    for show, n in counts.items():
        if n >= 0.01 * total:
            assert show in got
        if n < 0.005 * total:
            assert show not in got
    for show, est in got.items():
        assert abs(est - counts[show]) <= 0.001 * total


def _fold(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).casefold()


def test_identity_clusters_equal_union_find(spark, sf001):
    got = {r.client_id: (r.cluster_id, r.cluster_size) for r in jobs.client_identity_clusters(spark, sf001).collect()}
    _, rows = duck_rows(sf001, "SELECT DISTINCT client_id, name, surname, age, email FROM patrons")
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for cid, name, surname, age, email in rows:
        keys = []
        if email is not None:
            keys.append(("e", _fold(email)))
        if name is not None and surname is not None and age is not None:
            keys.append(("n", _fold(f"{name} {surname}"), age))
        for k in keys:
            if k in first:
                union(first[k], cid)
            else:
                first[k] = cid
    sizes = {}
    for cid in parent:
        sizes[find(cid)] = sizes.get(find(cid), 0) + 1
    expected = {cid: (find(cid), sizes[find(cid)]) for cid in parent}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_long_chain_is_one_cluster(spark):
    from stagedoor.operators.components import connected_components

    nodes = spark.range(2000).withColumnRenamed("id", "node")
    links = nodes.selectExpr("node", "node as group").unionAll(nodes.selectExpr("node", "node + 1 as group"))
    assert [r.component for r in connected_components(nodes, links).select("component").distinct().collect()] == [0]
