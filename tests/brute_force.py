"""Brute-force reference implementations, used as test oracles for logic that SQL cannot express."""

import io
import math
import re
import zipfile
from collections import Counter, defaultdict
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from xml.etree import ElementTree

import numpy as np

from ledewire.functions.keywords import STOP_WORDS
from ledewire.operators.terms import english_stop_words
from ledewire.schemas import EVENT_COLUMNS
from ledewire.sources.exports import MISSING_MARKERS
from tests.support import read_records


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def extract_keywords(title: str | None) -> list[str]:
    words = re.findall("[a-z]{3,}", (title or "").lower())
    return [word for word in words if word not in STOP_WORDS]


def parse_number(text: str | None) -> float | None:
    try:
        return float(text) if math.isfinite(float(text)) else None
    except (TypeError, ValueError):
        return None


def published_at(text: str | None) -> datetime | None:
    for parse in (datetime.fromisoformat, parsedate_to_datetime):
        try:
            return parse(text).astimezone(UTC).replace(microsecond=0)
        except (TypeError, ValueError):
            continue
    return None


def parse_feed_entries(body: str | None) -> list[tuple] | None:
    """Return ``(title, link, published, published_at)`` per entry, or None for an invalid feed."""
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None
    atom_ns = {"": "http://www.w3.org/2005/Atom"}
    if root.tag == "rss":
        tags = ("title", "link", "pubDate")
        raw_entries = [
            [item.findtext(tag) for tag in tags]
            for item in root.findall("channel/item")
        ]
    elif root.tag.endswith("}feed"):
        raw_entries = []
        for entry in root.findall("entry", atom_ns):
            links = entry.findall("link", atom_ns)
            hrefs = (
                link.get("href")
                for link in links
                if link.get("rel") in (None, "alternate")
            )
            title, published = (
                entry.findtext(tag, None, atom_ns) for tag in ("title", "published")
            )
            raw_entries.append([title, next(hrefs, None), published])
    else:
        return None
    cleaned_entries = [
        [(text or "").strip() or None for text in fields] for fields in raw_entries
    ]
    return [(*fields, published_at(fields[2])) for fields in cleaned_entries]


def registered_polls(data_dir: str) -> list[tuple]:
    """Return ``(poll, source, entries)`` tuples, where ``entries`` is None for a failed poll."""
    feeds_by_url = group_by(
        read_records(data_dir, "feed_registry"), lambda feed: feed["url"]
    )
    return [
        (
            poll,
            feed["source"],
            parse_feed_entries(poll["body"]) if poll["error"] is None else None,
        )
        for poll in read_records(data_dir, "feed_polls")
        for feed in feeds_by_url[poll["url"]]
    ]


def ingested_headlines(data_dir: str) -> list[tuple]:
    return [
        (poll["tick"], source, title or "", link or "", ts or poll["fetched_at"])
        for poll, source, entries in registered_polls(data_dir)
        for title, link, _, ts in entries or []
    ]


def export_url(body: str | None) -> str | None:
    urls = (
        line.split()[2] for line in (body or "").split("\n") if len(line.split()) > 2
    )
    return next((url for url in urls if "export" in url.casefold()), None)


def archive_lines(content: bytes | None) -> list[str] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        lines = re.split("\r?\n", archive.read(archive.infolist()[0]).decode())
    except (zipfile.BadZipFile, IndexError, UnicodeDecodeError):
        return None
    return lines if lines[-1] else lines[:-1]


def split_fields(line: str) -> list[str]:
    fields, state = [""], "start"
    for character in line:
        if character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif character == "\t" and state != "quoted":
            fields.append("")
            state = "start"
        else:
            fields[-1] += character
            state = "quoted" if state == "quoted" else "plain"
    return fields


def exported_events(data_dir: str, named_only: bool = True) -> list[dict]:
    listed_urls = {
        export_url(manifest["body"])
        for manifest in read_records(data_dir, "export_manifests")
    }
    null_markers, events = {"", *MISSING_MARKERS}, []
    for archive in read_records(data_dir, "export_archives"):
        if named_only and archive["url"] not in listed_urls:
            continue
        for line in archive_lines(archive["content"]) or []:
            fields = [
                None if text in null_markers else text for text in split_fields(line)
            ]
            if line.strip(" ") and len(fields) <= len(EVENT_COLUMNS):
                values = dict.fromkeys(EVENT_COLUMNS) | dict(zip(EVENT_COLUMNS, fields))
                events.append({"export_url": archive["url"], **values})
    return events


def country_summary(events: list[dict]) -> list[tuple]:
    """Return ``(country, events, avg_tone)``, sorted by descending event count."""
    summary = []
    for country, country_events in group_by(
        events, lambda event: event["actiongeo_countrycode"]
    ).items():
        tones = [
            tone
            for event in country_events
            if (tone := parse_number(event["avgtone"])) is not None
        ]
        if country is not None:
            summary.append(
                (
                    country,
                    len(country_events),
                    sum(tones) / len(tones) if tones else None,
                )
            )
    return sorted(summary, key=lambda row: (-row[1], row[0]))


def entity_name(text: str | None) -> str | None:
    stripped = (text or "").strip()
    return stripped.lower() if len(stripped) >= 3 else None


def page_rank(edge_weights: Counter, iterations: int) -> dict:
    nodes = {node for edge in edge_weights for node in edge}
    out_weights = Counter()
    for (node, _), weight in edge_weights.items():
        out_weights[node] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        new_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (node, target), weight in edge_weights.items():
            new_scores[target] += 0.85 * scores[node] * weight / out_weights[node]
        scores = new_scores
    return scores


def murmur3(data: bytes, seed: int = 42) -> int:
    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    state = seed
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B % 2**32
    state = (state ^ state >> 13) * 0xC2B2AE35 % 2**32
    return state ^ state >> 16


def terms(title: str) -> list[str]:
    tokens = re.split(r"\s", title.lower(), flags=re.ASCII)
    while title and tokens and not tokens[-1]:
        tokens.pop()
    return tokens


def term_frequencies(titles: list[str | None]) -> np.ndarray:
    stop_words = set(english_stop_words())
    frequencies = np.zeros((len(titles), 256))
    for row, title in enumerate(titles):
        for term in terms(title or ""):
            frequencies[row, murmur3(term.encode()) % 256] += term not in stop_words
    return frequencies


class Corpus:
    """Distinct headline titles represented as dense TF-IDF vectors."""

    def __init__(self, titles):
        title_counts = Counter(title or "" for title in titles)
        self.titles = list(title_counts)
        self.rows = np.array(list(title_counts.values()))
        self.frequencies = term_frequencies(self.titles)
        self.weights = np.log(
            (self.rows.sum() + 1) / (self.rows @ (self.frequencies > 0) + 1)
        )
        self.vectors = self.frequencies * self.weights

    def means(self, topics: np.ndarray) -> dict:
        return {
            topic: np.average(
                self.vectors[topics == topic], 0, self.rows[topics == topic]
            )
            for topic in sorted(set(topics.tolist()))
        }

    def distances(self, centroids: dict) -> np.ndarray:
        return np.stack(
            [
                np.square(self.vectors - centroid).sum(1)
                for centroid in centroids.values()
            ]
        )

    def nearest(self, centroids: dict) -> np.ndarray:
        return np.array(list(centroids))[self.distances(centroids).argmin(0)]

    def k_means(self, iterations: int, known: dict | None = None) -> dict:
        """Return each title's topic, initialized from ``known`` or else from its lowest hash bucket."""
        default_topics = (self.frequencies > 0).argmax(1) % 3
        topics = np.array(
            [(known or {}).get(*pair) for pair in zip(self.titles, default_topics)]
        )
        for _ in range(iterations):
            topics = self.nearest(self.means(topics))
        return dict(zip(self.titles, topics.tolist()))

    def settled_rows(self, topic_by_title: dict) -> int:
        """Count the rows whose nearest centroid is that of their assigned topic."""
        topics = np.array([topic_by_title[title] for title in self.titles])
        return self.rows[self.nearest(self.means(topics)) == topics].sum()
