"""Learning from a stream: a plain loop gives the same, and a stop loses and repeats nothing."""

import math
import os
from collections import Counter

import pytest

from medtrail.plans import learning as L
from medtrail.streaming import risk_feedback as R


def plain_loop(lines, eta=0.01):
    weights, out = {}, []
    for line in lines:
        label, *pairs = line.split()
        row = [(int(i), float(v)) for i, v in (p.split(":") for p in pairs)]
        p = 1 / (1 + math.exp(-sum(weights.get(i, 0.0) * v for i, v in row)))
        out.append((line, p))
        for i, v in row:
            weights[i] = weights.get(i, 0.0) + eta * (float(label) - p) * v
    return out, weights


def run(spark, folder, out, shards):
    lines = spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(folder)
    R.learn_from_stream(lines, out, shards=shards).awaitTermination()


def test_restarts_match_a_plain_loop(spark, sf001, out_dir, monkeypatch):
    lines = [r.line for r in spark.read.parquet(f"{sf001}/sample_lines.parquet").limit(90).collect()]
    folder, out = os.path.join(out_dir, "lines"), os.path.join(out_dir, "job")
    parts = [lines[:40], lines[40:70], lines[70:]]

    def arrive(part):
        spark.createDataFrame([(x,) for x in part], "line string").coalesce(1).write.mode("append").parquet(folder)

    arrive(parts[0])
    run(spark, folder, out, shards=1)
    arrive(parts[1])
    commit = R._commit

    def fail(*_):
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(R, "_commit", fail)
    with pytest.raises(Exception, match="stopped before the commit"):
        run(spark, folder, out, shards=1)
    assert R.scored_lines(spark, out).count() == 40
    monkeypatch.setattr(R, "_commit", commit)
    run(spark, folder, out, shards=1)
    arrive(parts[2])
    run(spark, folder, out, shards=1)
    run(spark, folder, out, shards=1)  # nothing new

    want, weights = plain_loop(lines)
    got = Counter((r.line, round(r.probability, 9)) for r in R.scored_lines(spark, out).collect())
    assert got == Counter((line, round(p, 9)) for line, p in want)
    learned = {r.feature_id: r.weight for r in R.learned_weights(spark, out).collect()}
    assert learned.keys() == weights.keys() and all(learned[i] == pytest.approx(w, abs=1e-12) for i, w in weights.items())


def test_whole_table(spark, sf001):
    """All lines come back, those without features have no say, and the predictions beat a coin."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored = L.online_risk_feedback(spark, data).collect()
    table = spark.read.parquet(f"{data}/sample_lines.parquet").collect()
    assert Counter(r.line for r in scored) == Counter(r.line for r in table)
    assert all(r.probability == 0.5 and r.predicted == 0 for r in scored if ":" not in r.line)
    loss = sum(-math.log(r.probability if r.label == 1 else 1 - r.probability) for r in scored) / len(scored)
    assert len(scored) > 5000 and loss < math.log(2)
