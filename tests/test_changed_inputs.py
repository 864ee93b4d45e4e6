"""Reports follow their input files within one session."""

import os

from dealclock.plans.context import context
from dealclock.sources.schemas import SOURCE_SCHEMAS


def test_context_is_renewed_when_a_file_changes(spark, tmp_path):
    def write(n):
        verdicts = spark.createDataFrame([(i, i, "razonable", 1, None) for i in range(n)],
                                         SOURCE_SCHEMAS["expert_verdicts"])
        verdicts.write.mode("overwrite").parquet(os.path.join(tmp_path, "expert_verdicts.parquet"))

    write(3)
    first = context(spark, str(tmp_path))
    assert context(spark, str(tmp_path)) is first and first.src.expert_verdicts.count() == 3
    write(5)
    second = context(spark, str(tmp_path))
    assert second.src.expert_verdicts.count() == 5 and second.ws.root != first.ws.root
