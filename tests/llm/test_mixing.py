import pytest

from bookpulse.llm.mixing import mix, weighted_targets
from tests.llm.corpora import SCHEMA, frame, prose


def shares(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share out ``total`` by weight, again and again, until no source is above its cap."""
    capped: dict = {}
    while True:
        left, open_weight = total - sum(capped.values()), sum(w for s, w in weights.items() if s not in capped)
        over = [s for s in sizes if s not in capped and left * weights[s] / open_weight > most * sizes[s]]
        if not over:
            return {s: capped.get(s, left * weights[s] / open_weight if open_weight else 0) for s in sizes}
        capped |= {s: most * sizes[s] for s in over}


def test_targets_equal_repeated_sharing(spark):
    sizes = {"a": 5000, "b": 40, "c": 300, "d": 10, "é": 900, None: 77}
    rows = weighted_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), [5, 2, 1], 1.5, 2)
    wanted = shares(sizes, dict(zip(sizes, [5, 2, 1, 5, 2, 1])), 1.5 * sum(sizes.values()), 2)
    assert {r.source: r.target for r in rows.collect()} == pytest.approx(wanted)


def test_each_source_takes_its_target_and_no_document_too_much(spark):
    texts = prose(12, 200)
    docs = frame(spark, texts, [["a", "b", None, "c"][i % 7 % 4] for i in range(len(texts))])
    rows = mix(docs, "doc_id", "source", "text", [5, 2, 1], 1.5, 2).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    taken, target = {}, {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").split())
        assert 0 <= r.taken <= 2 * r.size
        assert all(0 <= p <= 1 for p in r.positions) and list(r.positions) == sorted(r.positions)
        taken[r.source], target[r.source] = taken.get(r.source, 0) + r.taken, r.target
    assert taken == pytest.approx(target, abs=1)
    again = mix(docs.repartition(5), "doc_id", "source", "text", [5, 2, 1], 1.5, 2).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in rows)


def test_no_documents(spark):
    assert mix(spark.createDataFrame([], SCHEMA), "doc_id", "source", "text", [1], 1, 1).count() == 0


def test_positions_follow_the_schedules(spark):
    """At any time of the run, a source has been asked for the integral of its weight's schedule."""
    texts = ["word " * (1 + i * 7 % 40) for i in range(600)]
    rows = mix(frame(spark, texts, [["a", "b", None][i % 3] for i in range(600)]), "doc_id", "source", "text", [5, 2, 1], 1.5, 2).collect()
    for source, ramp in ((None, -0.5), ("a", 0.5), ("b", -0.5)):
        mine = [r for r in rows if r.source == source]
        assert all(r.positions == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions) for r in mine)
        for t in (0.1, 0.25, 0.5, 0.8, 1.0):
            taken = sum(r["size"] for r in mine for p in r.positions if p <= t)
            assert abs(taken - mine[0].target * (t + ramp * (t - t * t))) <= 40
