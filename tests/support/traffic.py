"""Helpers for measuring shuffle write size."""

from hashlib import sha256


def measure_shuffle_bytes(spark, action):
    """Return the shuffle bytes written while running ``action``, including by streaming queries."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        spark_context.listenerBus().waitUntilEmpty(120_000)
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    bytes_written = get_total_shuffle_bytes() - bytes_before
    assert bytes_written > 0
    return bytes_written


def make_incompressible_text(seed, length):
    """Generate deterministic text that resists shuffle compression."""
    digests = (
        sha256(f"{seed} {offset}".encode()).hexdigest()
        for offset in range(0, length, 64)
    )
    return "".join(digests)[:length]
