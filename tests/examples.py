"""Small synthetic logs whose metrics can be verified by hand."""

from datetime import timedelta

from tests.events import parse_timestamp, like, message, view

_FIRST_USER_PROFILE = {"gender": 1, "age": 18, "os": "iOS", "source": "ads"}

# User 1 uses both services, 2 uses only the messenger, 3 only views and receives messages,
# and 4 falls outside every age group.
FOUR_USER_EVENTS = [
    view(1, "00:00", **_FIRST_USER_PROFILE),
    view(1, "10:00", **_FIRST_USER_PROFILE),
    like(1, "10:05", **_FIRST_USER_PROFILE),
    view(1, "2024-01-09 00:00", **_FIRST_USER_PROFILE),
    message(1, 2, "10:01", **_FIRST_USER_PROFILE),
    message(1, 2, "10:02", **_FIRST_USER_PROFILE),
    message(1, 3, "10:15", **_FIRST_USER_PROFILE),
    message(2, 1, "11:00", gender=0, age=25, os="Android", source="organic"),
    view(3, "10:14:59", gender=0, age=26, os="iOS", source="ads"),
    view(4, "23:59:59", gender=1, age=101, os="Android", source="organic"),
]


def make_bucket_events(start: str, view_counts: list[int]) -> list[dict]:
    """Build one user's events for consecutive 15-minute buckets beginning at ``start``.

    Bucket ``i`` contains one message and ``view_counts[i]`` views.
    """
    timestamps = [
        parse_timestamp(start) + timedelta(minutes=15 * i)
        for i in range(len(view_counts))
    ]
    return [
        row
        for timestamp, count in zip(timestamps, view_counts, strict=True)
        for row in (message(1, 2, timestamp), *[view(1, timestamp)] * count)
    ]
