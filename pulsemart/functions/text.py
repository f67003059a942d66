"""Templates and number formatting for chat notifications."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_replace,
    when,
)

from pulsemart.functions.numbers import round_half_even

# Message templates with the exact wording sent to the chats.
FEED_SUMMARY = (
    "Аналитическая сводка по ленте новостей за {date} : "
    "DAU - {dau}, Просмотры - {views}, Лайки - {likes}, CTR -  {ctr}"
)
APP_GREETING = (
    "Доброе утро! Предлагаю ознакомиться с динамикой показателей "
    "всего приложения за прошедшую неделю"
)
ALERT = (
    "Метрика {metric}:\n"
    "текущее значение - {value}\n"
    "отклонение от предыдущего значения - {deviation}%\n"
    "{link}"
)

# Each report's charts in send order, mapped to (title, y-axis label).
FEED_CAPTIONS = {
    "dau": ("Активные пользователи за неделю", "DAU"),
    "views_and_likes": ("Просмотры и лайки за неделю", "Actions"),
    "ctr": ("CTR за неделю", "CTR"),
}
APP_CAPTIONS = {
    "dau_by_service": ("DAU ленты и сообщений", "DAU"),
    "shared_audience": ("DAU среди пользователей обоих сервисов", "DAU"),
    "views_and_likes": ("Лента: просмотры и лайки", "события"),
    "ctr": ("Лента: CTR", "CTR"),
    "events_per_user": ("Лента: событий на пользователя", "события"),
    "messages_per_user": ("Сообщений на пользователя", "сообщения"),
    "receivers_per_user": ("Получателей на отправителя", "получатели"),
    "event_share_by_os": ("Лента: доли ОС", "доля событий"),
    "dau_by_os": ("Лента: DAU по ОС", "DAU"),
    "ctr_by_os": ("Лента: CTR по ОС", "CTR"),
    "retention_feed_ads": ("Retention ленты: реклама", "когорта"),
    "retention_feed_organic": ("Retention ленты: органика", "когорта"),
    "retention_messenger_ads": ("Retention сообщений: реклама", "когорта"),
    "retention_messenger_organic": ("Retention сообщений: органика", "когорта"),
}

# Legend label overrides, keyed by series name.
LEGEND = {"value": "metric", "feed_dau": "лента новостей", "message_dau": "сообщения"}

UNDEFINED = "n/a"


def metric_title(metric: Column) -> Column:
    """Return a metric's display name."""
    return when(metric == "ctr", "CTR").otherwise(metric)


def render_template(template: str, **fields: Column) -> Column:
    """Replace each ``{name}`` placeholder with the matching column. Nulls render as ``n/a``."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(coalesce(fields[name].cast("string"), lit(UNDEFINED)))
    return concat(*parts)


def format_fixed_decimals(value: Column, decimals: int) -> Column:
    """Format a number to exactly ``decimals`` places, rounding half to even. Null stays null."""
    text = format_string(f"%.{decimals}f", round_half_even(value, decimals))
    return when(value.isNotNull(), text)


def format_trimmed_decimals(value: Column, decimals: int) -> Column:
    """Format a number in fixed-point with one to ``decimals`` places, trimming trailing zeros."""
    return regexp_replace(format_fixed_decimals(value, decimals), r"(\.\d+?)0+$", "$1")
