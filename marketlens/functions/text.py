"""Text columns: scored article text, display labels, alert messages and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def article_text(title: Column | str, description: Column | str) -> Column:
    """``title. description``, or the title alone when the description is NULL or empty."""
    t, d = _col(title), _col(description)
    return F.when(d.isNull() | (d == F.lit("")), t).otherwise(F.concat(t, F.lit(". "), d))


def sentiment_or_neutral(c: Column | str) -> Column:
    """The stored sentiment, with NULL or empty shown as NEUTRAL."""
    c = _col(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("NEUTRAL"))


def display_label(c: Column | str) -> Column:
    """POSITIVE or NEGATIVE when stored exactly so, otherwise NEUTRAL."""
    c = _col(c)
    return F.when(c == F.lit("POSITIVE"), F.lit("POSITIVE")) \
        .when(c == F.lit("NEGATIVE"), F.lit("NEGATIVE")).otherwise(F.lit("NEUTRAL"))


def label_color(label: Column | str) -> Column:
    c = _col(label)
    return F.when(c == F.lit("POSITIVE"), F.lit("green")) \
        .when(c == F.lit("NEGATIVE"), F.lit("red")).otherwise(F.lit("gray"))


def short_title(title: Column | str, n: int = config.SHORT_TITLE_CHARS) -> Column:
    """First ``n`` characters of the title followed by ``...``."""
    return F.concat(F.substring(_col(title), 1, n), F.lit("..."))


def html_escape(c: Column | str) -> Column:
    """Escape ``&``, ``<`` and ``>`` for an HTML message."""
    c = _col(c)
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;"))


def sentiment_marker(sentiment: Column | str) -> Column:
    """Marker by upper-cased sentiment: bullish, bearish or neutral."""
    s = F.upper(_col(sentiment))
    return F.when(s.isin("POSITIVE", "BULLISH"), F.lit("[+]")) \
        .when(s.isin("NEGATIVE", "BEARISH"), F.lit("[-]")).otherwise(F.lit("[=]"))


def news_message(title, source_name, url, sentiment) -> Column:
    """HTML alert text for a stored article."""
    return F.concat(
        sentiment_marker(sentiment), F.lit(" <b>"), F.coalesce(html_escape(title), F.lit("")),
        F.lit("</b>\n<i>"), F.coalesce(html_escape(source_name), F.lit("")),
        F.lit("</i>\n<a href=\""), F.coalesce(F.replace(_col(url), F.lit("\""), F.lit("%22")), F.lit("")),
        F.lit("\">Read</a>"),
    )


def _fixed(c: Column, places: int) -> Column:
    """A number rounded half away from zero to ``places`` decimals, as plain text."""
    return F.format_string(f"%.{places}f", F.round(c, places))


def signal_message(token, price, take_profit, stop_loss, probability, bar_ts) -> Column:
    """Markdown alert text for a LONG signal."""
    p, tp, sl = _col(price), _col(take_profit), _col(stop_loss)
    tp_pct = F.try_divide(tp - p, p) * F.lit(100.0)
    sl_pct = F.try_divide(p - sl, p) * F.lit(100.0)
    na = F.lit("n/a")
    return F.concat(
        F.lit("*LONG* `"), _col(token), F.lit("/USDT`\n"),
        F.lit("Entry: "), _fixed(p, 4), F.lit("\n"),
        F.lit("Take profit: "), F.coalesce(_fixed(tp, 4), na), F.lit(" (+"),
        F.coalesce(_fixed(tp_pct, 1), na), F.lit("%)\n"),
        F.lit("Stop loss: "), F.coalesce(_fixed(sl, 4), na), F.lit(" (-"),
        F.coalesce(_fixed(sl_pct, 1), na), F.lit("%)\n"),
        F.lit("Probability: "), F.coalesce(_fixed(_col(probability), 2), na), F.lit("%\n"),
        F.lit("Bar: "), F.date_format(_col(bar_ts), "yyyy-MM-dd HH:mm"),
    )


def with_separators(c: Column | str, places: int) -> Column:
    """Comma thousands separators and exactly ``places`` decimals (half away from zero)."""
    c = _col(c)
    return F.format_number(F.round(c, places), places)
