import pytest
from pyspark import RDD
from pyspark.sql.udf import UserDefinedFunction


@pytest.fixture
def built_ins_only(monkeypatch):
    """Fail the test if it creates an RDD or UDF, which could run Python code on the executors."""
    for cls in (RDD, UserDefinedFunction):
        monkeypatch.setattr(
            cls,
            "__init__",
            lambda *_, **__: pytest.fail("Python code was sent to the executors."),
        )
