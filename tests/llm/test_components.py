"""Connected components against a plain union of sets."""

import random

from tidemark.llm.components import components


def labelled(edges):
    least = {}
    for a, b in edges:
        x, y = least.setdefault(a, a), least.setdefault(b, b)
        least |= {k: min(x, y) for k, v in least.items() if v in (x, y)}
    return least


def stages(spark, group):
    """How many stages the jobs of a group have run."""
    tracker = spark.sparkContext.statusTracker()
    infos = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return sum(1 for i in infos if i and i.numCompletedTasks)


def test_labels_of_long_paths_and_stars_take_few_stages(spark):
    pick = random.Random(4)
    path = [(i, i + 1) for i in range(200)]
    star = [(999, i) for i in range(300, 500)]
    edges = path + star + [(pick.randrange(600, 700), pick.randrange(600, 700)) for _ in range(60)] + [(5, 4), (-7, -7), (-3, -9)]
    names = list(range(-10, 1000))
    pick.shuffle(names)
    edges = [(names[a], names[b]) for a, b in edges]
    pick.shuffle(edges)
    spark.sparkContext.setJobGroup("components-test", "")
    try:
        got = components(spark.createDataFrame(edges, "a long, b long").where("a <> b").repartition(8)).collect()
        ran = stages(spark, "components-test")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    expected = {k: v for k, v in labelled(edges).items() if any(k in e and e[0] != e[1] for e in edges)}
    assert len(got) == len(expected) and {r.node: r.label for r in got} == expected
    assert ran <= 60, ran
