"""Test JDBC round trips against the embedded in-memory Derby database bundled with Spark."""

import uuid
from dataclasses import replace

import pytest

from pulsemart.operators.activity import user_feed
from pulsemart.queries.mart_sql import MART_YESTERDAY
from pulsemart.queries.retention_sql import RETENTION_MATRIX
from pulsemart.sources.database import Database, DatabaseNotConfigured
from tests.events import view


@pytest.fixture
def database() -> Database:
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3)


def test_session_config_takes_precedence_over_environment(spark, monkeypatch):
    monkeypatch.delenv("PULSEMART_JDBC_URL", raising=False)
    session = spark.newSession()
    with pytest.raises(DatabaseNotConfigured):
        Database.from_settings(session)

    # The JDBC URLs and password are dummy values.
    session.conf.set("spark.pulsemart.jdbc.url", "jdbc:example:session")
    monkeypatch.setenv("PULSEMART_JDBC_URL", "jdbc:example:environment")
    monkeypatch.setenv("PULSEMART_JDBC_PASSWORD", "made-up")
    db = Database.from_settings(session)
    assert (db.url, db.credentials["password"]) == ("jdbc:example:session", "made-up")
    assert "made-up" not in repr(db)
