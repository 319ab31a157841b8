import datetime as dt

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    """Aware UTC datetime from ISO text."""
    v = dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    return v if v.tzinfo else v.replace(tzinfo=UTC)


def as_utc(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(UTC) if v.tzinfo else v.replace(tzinfo=UTC)
    return v


def rows(df, *cols):
    out = []
    for r in df.select(*cols).collect() if cols else df.collect():
        out.append(tuple(as_utc(x) for x in r))
    return sorted(out, key=lambda t: tuple("" if x is None else str(x) for x in t))


def messages(spark, bodies):
    """device_messages rows from (message_id, data, ingestion_time text)."""
    data = [(m, d, ts(t) if t else None) for m, d, t in bodies]
    return spark.createDataFrame(data, "message_id string, data string, ingestion_time timestamp")


def largest_method(df) -> int:
    """Bytes of the largest method that Spark generates for ``df``; the JVM never compiles those above 8000."""
    plan = df._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(df.sparkSession.sparkContext._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
