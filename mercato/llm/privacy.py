"""Personal data in texts: exact patterns joined with a skip-chain conditional random field.

Patterns find e-mail and IP addresses, payment cards and international phone
numbers.  The field labels every number-like or address-like token.  Its chain
links neighbouring tokens; its skip edges link repeats of a token and numbers
with the same last digits, however far apart.  Loopy message passing lets all
mentions of one entity in a document settle on one label, so a phone number is
also found where it is written without its country code.  The field learns from
the pattern matches of a bounded sample.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.frames import document_texts, map_batches

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCUMENTS = 20_000  # documents the field learns from, at most
SAMPLE_MENTIONS = 50_000  # tokens it learns from, at most

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?:\+|\(|\+\()?[0-9](?:[ ().-]{0,2}[0-9])*+")
_ADDRESS_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Address spans, found from their at-signs so that long words cost no retries."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _ADDRESS_CHARS:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        last = match.end() if match else at + 1
        if match:
            found.append((start, last))
        at = text.find("@", last)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the patterns as (kind, start, end), by kind and start, in code points."""
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((3, *m.span()))
    return found


def _tokens(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Tokens the field labels, as (start, end, label); label 0 means no personal data."""
    found = [(a, b, k + 1) for k, a, b in spans]
    taken = sorted((a, b) for _, a, b in spans)
    i = 0
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() < 5:
            continue
        while i < len(taken) and taken[i][1] <= m.start():
            i += 1
        if i == len(taken) or taken[i][0] >= m.end():
            found.append((*m.span(), 0))
    return sorted(found)


def _features(token: str) -> list[float]:
    digits = _NOT_DIGIT.sub("", token)
    n = len(digits)
    sizes = (n < 7, 7 <= n < 9, 9 <= n < 12, 12 <= n < 16, 16 <= n < 20, n >= 20)
    dots = token.count(".")
    return [1.0, *map(float, sizes), float("@" in token), float("(" in token), float("-" in token),
            float(dots == 3 and "@" not in token), float(dots not in (0, 3)), float(16 <= n < 20 and luhn(digits))]


N_FEATURES, N_LABELS = len(_features("0")), len(KINDS) + 1


def _edges(text: str, tokens: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Chain edges between neighbours and skip edges from each token to the last one like it."""
    last: dict[str, int] = {}
    skips = []
    for i, (a, b, _) in enumerate(tokens):
        digits = _NOT_DIGIT.sub("", text[a:b])
        key = text[a:b].lower() if "@" in text[a:b] else digits[-7:]
        if key in last:
            skips.append((last[key], i))
        last[key] = i
    return [(i, i + 1) for i in range(len(tokens) - 1)], skips


def _graph(texts: list[str | None]) -> dict:
    """One graph over the tokens of all texts; texts share no edges."""
    owner, tokens, features, chain, skip, spans = [], [], [], [], [], []
    for d, text in enumerate(texts):
        spans.append(found := pattern_spans(text) if text else [])
        own = _tokens(text, found) if text else []
        if own:
            base = len(tokens)
            a, b = _edges(text, own)
            chain += [(base + i, base + j) for i, j in a]
            skip += [(base + i, base + j) for i, j in b]
            owner += [d] * len(own)
            tokens += own
            features += [_features(text[s:e]) for s, e, _ in own]
    shape = lambda x: np.array(x, dtype=np.int64).reshape(-1, 2)
    return {"owner": owner, "tokens": tokens, "spans": spans, "chain": shape(chain), "skip": shape(skip),
            "features": np.array(features, dtype=np.float64).reshape(-1, N_FEATURES)}


def _neighbour_labels(labels: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each token, how many of its neighbours carry each label."""
    counts = np.zeros((len(labels), N_LABELS))
    np.add.at(counts, edges[:, 0], np.eye(N_LABELS)[labels[edges[:, 1]]])
    np.add.at(counts, edges[:, 1], np.eye(N_LABELS)[labels[edges[:, 0]]])
    return counts


def learn(rows: np.ndarray, labels: np.ndarray, steps: int = 300, penalty: float = 1e-3) -> np.ndarray:
    """Weights that maximise the pseudo-likelihood: each label given features and neighbours."""
    weights = np.zeros((N_FEATURES + 2 * N_LABELS, N_LABELS))
    if not len(labels):
        return weights
    wanted = np.eye(N_LABELS)[labels]
    for step in range(steps):
        scores = rows @ weights
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        scores /= scores.sum(axis=1, keepdims=True)
        weights += 2.0 / (1 + step / 100) * (rows.T @ (wanted - scores) / len(labels) - penalty * weights)
    return weights


def propagate(nodes: np.ndarray, edges: np.ndarray, tables: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Label probabilities after loopy sum-product message passing.

    ``tables[e, k, l]`` is the potential of labels k and l at the ends of edge e.
    """
    n = len(edges)
    source, target = np.concatenate([edges, edges[:, ::-1]]).T if n else (np.zeros(0, int), np.zeros(0, int))
    tables = np.concatenate([tables, tables.transpose(0, 2, 1)]) if n else tables
    back = np.concatenate([np.arange(n, 2 * n), np.arange(n)])
    messages = np.zeros((2 * n, N_LABELS))
    for _ in range(rounds if n else 0):
        beliefs = nodes.copy()
        np.add.at(beliefs, target, messages)
        sent = (beliefs[source] - messages[back])[:, :, None] + tables
        top = sent.max(axis=1)
        new = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
    beliefs = nodes.copy()
    np.add.at(beliefs, target, messages)
    beliefs = np.exp(beliefs - beliefs.max(axis=1, keepdims=True))
    return beliefs / beliefs.sum(axis=1, keepdims=True)


def _infer(graph: dict, weights: np.ndarray) -> np.ndarray:
    unary, chain, skip = np.split(weights, [N_FEATURES, N_FEATURES + N_LABELS])
    nodes = graph["features"] @ unary
    labels = np.array([t[2] for t in graph["tokens"]], dtype=np.int64)
    nodes[labels > 0] = -50.0  # pattern matches are certain and only inform the others
    nodes[np.flatnonzero(labels > 0), labels[labels > 0]] = 0.0
    edges = np.concatenate([graph["chain"], graph["skip"]])
    tables = np.concatenate([np.broadcast_to((t + t.T) / 2, (len(e), N_LABELS, N_LABELS))
                             for t, e in ((chain, graph["chain"]), (skip, graph["skip"]))])
    return propagate(nodes, edges, tables)


def train_field(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                sample_mentions: int = SAMPLE_MENTIONS) -> np.ndarray:
    """Weights of the field, learned from pattern matches in a bounded sample of documents."""
    texts = document_texts(documents)
    share = min(1.0, sample_documents / max(1, documents.count()))
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def gather(batch):
        graph = _graph(batch.column(1).to_pylist())
        labels = np.array([t[2] for t in graph["tokens"]], dtype=np.int64)
        rows = np.hstack([graph["features"], _neighbour_labels(labels, graph["chain"]),
                          _neighbour_labels(labels, graph["skip"])]) if len(labels) else []
        return {"label": labels, "features": list(rows)}

    seen = map_batches(sample, gather, "label int, features array<double>").limit(sample_mentions).collect()
    return learn(np.array([r["features"] for r in seen]).reshape(-1, N_FEATURES + 2 * N_LABELS),
                 np.array([r["label"] for r in seen], dtype=np.int64))


def personal_data(documents: DataFrame, weights: np.ndarray | None = None, certainty: float = 0.5) -> DataFrame:
    """Personal data in each document: ``doc_id, pattern_spans, spans``.

    Both are arrays of (kind, start, end), ordered by kind (e-mail, IP, card,
    phone) and start, in code points with the end exclusive.  ``spans`` adds to
    the pattern matches the tokens that the field labels with at least
    ``certainty``.  ``documents`` needs ``doc_id`` and ``text``; other columns
    are ignored.  A null or empty text has no spans; repeated documents each
    get their row.
    """
    weights = train_field(documents) if weights is None else weights

    def find(batch):
        graph = _graph(batch.column(1).to_pylist())
        every = [list(s) for s in graph["spans"]]
        if len(graph["tokens"]):
            chances = _infer(graph, weights)
            best = chances.argmax(axis=1)
            for i in np.flatnonzero((best > 0) & (chances.max(axis=1) >= certainty)).tolist():
                start, end, known = graph["tokens"][i]
                if not known:
                    every[graph["owner"][i]].append((int(best[i]) - 1, start, end))
        rows = lambda found: [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(s)] for s in found]
        return {"doc_id": batch.column(0), "pattern_spans": rows(graph["spans"]), "spans": rows(every)}

    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    return map_batches(document_texts(documents), find, f"doc_id bigint, pattern_spans {kind}, spans {kind}")
