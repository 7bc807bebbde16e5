"""The design model learns a religion code that the design determines, and scores every entry."""

from __future__ import annotations

import datetime
import random

from vexillo.plans.model import held_out_accuracy, religion_from_design
from vexillo.schema import FLAGS_SCHEMA


def test_model_learns_a_design_rule(spark):
    # Invented entries whose religion code follows from crescent, icon and text.
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        values = {f.name: rng.randint(0, 1) for f in FLAGS_SCHEMA.fields}
        values.update(
            flag_id=i, name=f"N{i}", landmass=1, zone=1, language=1, area=rng.randint(0, 500),
            population=rng.randint(0, 90), bars=rng.randint(0, 3), stripes=rng.randint(0, 9), colors=3,
            mainhue=rng.choice(["red", "Blue ", "green"]), topleft="red", botright="blue",
            recorded_at=datetime.datetime(2026, 1, 1), sunstars=rng.randint(0, 5), circles=0,
        )
        values["religion"] = values["crescent"] * 4 + values["icon"] * 2 + values["text"]
        if i % 50 == 0:
            values["religion"] = None
        rows.append(tuple(values[f.name] for f in FLAGS_SCHEMA.fields))
    flags = spark.createDataFrame(rows, FLAGS_SCHEMA)
    predictions = religion_from_design(flags)
    assert predictions.count() == 3000
    summary = held_out_accuracy(predictions).first()
    assert summary["entries"] > 300
    assert summary["accuracy"] > 0.95 > summary["majority_share"]
