from tests.conftest import spark, workdir  # re-export the shared fixtures

__all__ = ["spark", "workdir"]
