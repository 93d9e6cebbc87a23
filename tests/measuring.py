"""Helpers for capturing Spark stage metrics from the driver's status store."""

from contextlib import contextmanager


def _iter_stages(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages_newest_first = (
        sc.statusStore().stageList(None, False, False, no_quantiles, None).iterator()
    )
    while stages_newest_first.hasNext():
        yield stages_newest_first.next()


@contextmanager
def recorded_stages(spark):
    """Yield a list that is populated on exit with the stages run inside the block."""
    last_stage_id = next((stage.stageId() for stage in _iter_stages(spark)), -1)
    stages = []
    yield stages
    for stage in _iter_stages(spark):
        if stage.stageId() <= last_stage_id:
            break
        stages.append(stage)
