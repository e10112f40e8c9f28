"""Jobs whose result is checked by a brute-force computation, an exact round
trip, a tolerance or an equal batch job, on the smallest test tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from relgraph.plans import corpus_queries as cq
from relgraph.plans import reference_sql
from relgraph.streaming import ingest

from compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def brute_force_raw(lines, names):
    entries = set(names)
    lengths = sorted({len(n) for n in entries}, reverse=True)
    found = []
    for file_name, line_no, line in lines:
        i = 0
        while i < len(line):
            for n in lengths:
                if line[i:i + n] in entries:
                    found.append((file_name, line_no, i, line[i:i + n]))
                    i += n
                    break
            else:
                i += 1
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_raw_text_mentions_equal_brute_force(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    names = [r.name for r in cq.dictionary_load(spark, folder).collect()]
    lines = [tuple(r) for r in cq.corpus_current_lines(spark, folder).select("file_name", "line_no", "line").collect()]
    got = [tuple(r) for r in cq.raw_text_mentions(spark, folder).collect()]
    assert sorted(got) == sorted(brute_force_raw(lines, names))


def test_reach_estimates_within_five_percent(spark, folder):
    exact = {r.name: (r.lines, r.files) for r in cq.name_mention_counts(spark, folder).collect() if r.mentions}
    approx = {r.name: (r.approx_lines, r.approx_files) for r in cq.name_reach_estimate(spark, folder).collect()}
    assert set(approx) == set(exact)
    for name, (lines, files) in exact.items():
        assert abs(approx[name][0] - lines) <= 0.05 * lines
        assert abs(approx[name][1] - files) <= 0.05 * files


def test_rank_quantiles_are_ranks_near_their_position(spark, folder):
    ranks = sorted(r.rank for r in cq.pagerank_ranks(spark, folder).collect())
    n = len(ranks)
    for row in cq.rank_quantiles(spark, folder).collect():
        assert row.value in ranks
        target = math.ceil(row.p * n)
        positions = [i + 1 for i, v in enumerate(ranks) if v == row.value]
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_converged_ranks_solve_the_fixed_point(spark, folder):
    edges = cq.normalized_weights(spark, folder).select("src", "dst", "weight").collect()
    ids = sorted({e.src for e in edges} | {e.dst for e in edges})
    index = {v: i for i, v in enumerate(ids)}
    m = np.zeros((len(ids), len(ids)))
    for e in edges:
        m[index[e.dst], index[e.src]] += e.weight
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * m, np.full(len(ids), 0.15))
    got = {r.id: r.rank for r in cq.pagerank_converged(spark, folder).collect()}
    assert set(got) == set(ids)
    for v in ids:
        assert abs(got[v] - exact[index[v]]) <= 1e-6 * exact[index[v]]


def test_resumed_runs_equal_unbroken_runs(spark, folder):
    ranks = {r.id: r.rank for r in cq.pagerank_ranks(spark, folder).collect()}
    resumed = {r.id: r.rank for r in cq.pagerank_resume_from_round(spark, folder).collect()}
    assert resumed.keys() == ranks.keys()
    for k in ranks:
        assert resumed[k] == pytest.approx(ranks[k], rel=1e-12)
    labels = {r.id: r.label for r in cq.lpa_ordered_labels(spark, folder).collect()}
    assert {r.id: r.label for r in cq.lpa_ordered_resume_from_round(spark, folder).collect()} == labels


def test_round_history_and_traces_agree(spark, folder):
    history = cq.lpa_round_history(spark, folder)
    final = {r.id: r.label for r in history.where("variant = 'ordered' AND round = 5").collect()}
    assert final == {r.id: r.label for r in cq.lpa_ordered_labels(spark, folder).collect()}
    counts = {(r.variant, r.round): r.n for r in history.groupBy("variant", "round").count()
              .withColumnRenamed("count", "n").collect()}
    assert len(set(counts.values())) == 1 and len(counts) == 12
    trace = cq.lpa_convergence_trace(spark, folder).collect()
    assert sorted((r.variant, r.round) for r in trace) == sorted((v, r) for v in ("sync", "ordered")
                                                                 for r in range(1, 6))


def test_results_round_trip_is_exact(spark, folder):
    mined = {r.id: (r.community, r.rank) for r in cq.mine_relationships(spark, folder).collect()}
    back = {r.id: (r.community, r.rank) for r in cq.results_round_trip(spark, folder).collect()}
    assert back == mined


def test_communities_are_dense_and_cover_the_graph(spark, folder):
    by_rank = cq.communities_by_rank(spark, folder).collect()
    ids = {r.id for r in cq.label_seeds_by_name(spark, folder).collect()}
    assert {r.id for r in by_rank} == ids
    communities = sorted({r.community for r in by_rank})
    assert communities == list(range(1, len(communities) + 1))
    assert sorted(r.position for r in by_rank) == list(range(1, len(ids) + 1))
    members = cq.community_members(spark, folder).collect()
    assert sum(r.size for r in members) == len(ids)
    agreement = cq.community_agreement(spark, folder).collect()
    assert sum(r.shared for r in agreement) == len(ids)
    edges = cq.gexf_edges(spark, folder)
    assert edges.count() == cq.normalized_weights(spark, folder).count()


def test_daily_volume_counts_every_delivery(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("corpus_lines", "name_list"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    names = reference_sql.load("dictionary_load").strip()
    expected = con.execute(f"""
        {names.replace('SELECT name FROM names', '')},
        r AS (SELECT row_number() OVER () AS row_id, CAST(timezone('UTC', loaded_at) AS DATE) AS day, line
              FROM corpus_lines WHERE line IS NOT NULL),
        t AS (SELECT row_id, day, unnest(string_split(line, ' ')) AS name FROM r),
        m AS (SELECT row_id, day, name, count(*) AS k FROM t JOIN names USING (name) GROUP BY 1, 2, 3)
        SELECT day, name, CAST(count(*) AS BIGINT) AS rows, CAST(sum(k) AS BIGINT) AS mentions
        FROM m GROUP BY day, name""").df()
    got = ingest.streaming_daily_name_volume(spark, folder).toPandas()
    assert_same_rows(rows_of(got.astype({"day": "datetime64[ns]"})), rows_of(expected.astype({"day": "datetime64[ns]"})))
