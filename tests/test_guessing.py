import datetime as dt
import random

import pytest

from shopfloor.plans.guessing import password_guessing
from shopfloor.sources.tables import SCHEMAS

START = dt.datetime(2026, 10, 12, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("seed", range(3))
def test_peaks_agree_with_trying_every_span(spark, seed):
    """Made-up sign-in requests; passwords are placeholders."""
    draw = random.Random(seed)
    users = [(i, f"user{i}", f"user{i}@example.com", "h", None, None, None) for i in range(3)]
    logins = [(n, draw.choice([None, f"user{i}"]), f"USER{i}@example.com" if n % 2 else "", draw.choice(["a", "b", "c", "d", "e", "", None]),
               START + dt.timedelta(hours=draw.randrange(0, 200, 6)))
              for n in range(150) for i in [draw.choice([0, 0, 0, 1])]]
    logins += logins[:20]
    found = password_guessing(spark.createDataFrame(logins, SCHEMAS["logins"]), spark.createDataFrame(users, SCHEMAS["users"])).collect()
    tried = {}
    for _, username, email, password, at in set(logins):
        name = email.lower().split("@")[0] or username
        if password and name:
            tried.setdefault(name, []).append((at, password))
    wanted = {}
    for name, attempts in tried.items():
        spans = [(-len({p for t, p in attempts if start <= t < start + dt.timedelta(hours=24)}), start) for start, _ in attempts]
        wanted[name] = (len(attempts), -min(spans)[0], min(spans)[1])
    assert {x.username: (x.attempts, x.peak_passwords, x.peak_start.astimezone(dt.timezone.utc)) for x in found} == wanted
