"""Measure input and shuffle row counts using Spark stage metrics."""

from itertools import takewhile


def rows_read(spark, action):
    """Run the action and return the total number of rows its tasks read from files."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def rows_shuffled(spark, action):
    """Run the action and return the total number of shuffle rows its tasks wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def _run_and_get_stages(spark, action):
    context = spark.sparkContext._jsc.sc()

    def list_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return (stages.apply(i) for i in range(stages.size()))

    last_stage_id = next((stage.stageId() for stage in list_stages()), -1)
    action()
    return takewhile(lambda stage: stage.stageId() > last_stage_id, list_stages())
