"""Brute-force reference implementations of the corpus operators."""

import math
import re
import string
from collections import Counter
from itertools import accumulate, combinations, groupby, pairwise, product
from operator import mul

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def near_duplicate_rows(rows: list[tuple], min_jaccard_percent: int) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= min_jaccard_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            for index in merged:
                components[index] = merged
    min_ids = [
        min(
            (rows[index][0] for index in component if rows[index][0] is not None),
            default=None,
        )
        for component in components
    ]
    return [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def repeated_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    hashes_by_text = [
        [
            hash(text[offset : offset + length])
            for offset in range(len(text) - length + 1)
        ]
        for text in texts
    ]
    counts = Counter(window_hash for hashes in hashes_by_text for window_hash in hashes)
    spans_by_text = []
    for hashes in hashes_by_text:
        spans = []
        for offset in (
            offset
            for offset, window_hash in enumerate(hashes)
            if counts[window_hash] > 1
        ):
            start = spans.pop()[0] if spans and offset <= spans[-1][1] else offset
            spans.append((start, offset + length))
        spans_by_text.append(spans)
    return spans_by_text


def word_windows(text: bytes, width: int) -> list[tuple[tuple[str, ...], int, int]]:
    decoded = text.decode()
    byte_offsets = [0, *accumulate(len(character.encode()) for character in decoded)]
    matches = list(re.finditer(r"([^\W_]+)(?:_|[^\w\x20\x09-\x0D])*[ \t]*", decoded))
    words = tuple(match[1].casefold() for match in matches)
    return [
        (
            words[i : i + width],
            byte_offsets[matches[i].start()],
            byte_offsets[matches[i + width - 1].end()],
        )
        for i in range(len(words) - width + 1)
    ]


def normalize_tokens(text: str) -> str:
    """Return the case-folded word and symbol tokens joined by spaces, or an empty string if there are no words."""
    tokens = re.findall(
        r"[^\W_]+|[$%&*+/<=>^`|~©€£]|(?<![^\W_])-|!(?==)", text.casefold()
    )
    return " ".join(tokens) if folded(text) else ""


def lines_and_sentence_runs(text: bytes, min_chars: int) -> list[tuple[str, int, int]]:
    lines = [line.span() for line in re.finditer(rb"[^\n]+", text)]
    sentence_ends = [
        match.end() for match in re.finditer(rb"[.!?][^\w\s.!?]{0,3}\s+", text)
    ]
    segments = pairwise(
        sorted({*sentence_ends, *(boundary for line in lines for boundary in line)})
    )
    sentences = [
        (start, end) for start, end in segments if folded(text[start:end].decode())
    ]
    spans = [(start, min(end + 1, len(text))) for start, end in lines]
    sentences_by_line = [
        [sentence for sentence in sentences if start <= sentence[0] < end]
        for start, end in lines
    ]
    full_line_spans = {
        (line_sentences[0][0], line_sentences[-1][1])
        for line_sentences in sentences_by_line
        if line_sentences
    }
    for index, (start, _) in enumerate(sentences):
        for _, end in sentences[index:]:
            if len(folded(text[start:end].decode().casefold())) >= min_chars:
                spans += {(start, end)} - full_line_spans
                break
    return [
        (normalized, start, end)
        for start, end in spans
        if (normalized := normalize_tokens(text[start:end].decode()))
    ]


def remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def folded(text: str | None) -> str:
    return " ".join(
        "".join(chars)
        for is_word, chars in groupby((text or "").lower(), str.isalnum)
        if is_word
    )


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between the pattern and any substring of the text."""
    costs = [0] * (len(text) + 1)
    for pattern_char in pattern:
        row = [costs[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    costs[i] + (text_char != pattern_char),
                    costs[i + 1] + 1,
                    row[-1] + 1,
                )
            )
        costs = row
    return min(costs)


def base_license_row(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    positions = range(len(words))
    hits = [
        (start, label)
        for label, phrase in phrases.items()
        for start in positions
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        doc_id,
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_license_notices(words: list[str], templates) -> set[str]:
    """Return labels of templates whose key phrases all occur within ``slack`` of their expected offsets from one anchor phrase."""
    labels = set()
    for template in templates:
        implied_starts = [
            [
                i - offset
                for i in range(len(words))
                if words[i : i + len(phrase)] == phrase
            ]
            for offset, phrase in template.key_phrases
        ]
        for alignment in product(*implied_starts):
            if any(
                all(abs(start - anchor) <= template.slack for start in alignment)
                for anchor in alignment
            ):
                labels.add(template.label)
    return labels


def best_fit_loads(lengths: list[int], window: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= window), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def top_k_rows(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def collocation_rows(
    rows: list[tuple], min_count: int, max_words: int, subsumption_percent: int
) -> list[tuple]:
    counts = Counter()
    for _, text, lang in rows:
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)
        ):
            words = tuple(re.findall(r"[^ \t]+", clause))
            spans = [
                (start, end)
                for start in range(len(words))
                for end in range(start, min(start + max_words, len(words)) + 1)
            ]
            counts.update((lang or "und", words[start:end]) for start, end in spans)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start, end in combinations(range(len(words) + 1), 2)
        if end - start < len(words)
        and 100 * count >= subsumption_percent * counts[lang, words[start:end]]
    }
    results = []
    for lang, words in candidates.keys() - subsumed:
        count, total_words = counts[lang, words], counts[lang, ()]
        splits = [
            (split, counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        score, _, left_count, right_count = min(
            (1000 * count * total_words // (left * right), split, left, right)
            for split, left, right in splits
        )
        results.append(
            (lang, " ".join(words), count, left_count, right_count, total_words, score)
        )
    return results


def tf_idf_vectors(texts: list[str]) -> list[dict[str, float]]:
    padded_texts = [f" {folded(text)} " for text in texts]
    ngram_counts = [
        Counter(
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        )
        for padded in padded_texts
    ]
    doc_freqs = Counter(ngram for counts in ngram_counts for ngram in counts)
    idf = {
        ngram: 1 + math.log((1 + len(texts)) / (1 + count))
        for ngram, count in doc_freqs.items()
    }
    vectors = [
        {ngram: (1 + math.log(count)) * idf[ngram] for ngram, count in counts.items()}
        for counts in ngram_counts
    ]
    return [
        {ngram: value / math.hypot(*vector.values()) for ngram, value in vector.items()}
        for vector in vectors
    ]


def ftrl_logits(
    vectors: list[dict], labels: list[int], order: list[int], learner
) -> list[list[float]]:
    """Train FTRL-Proximal on the examples in ``order`` and return the logits of all vectors."""
    classes = range(max(labels) + 1)
    z = Counter()
    n = Counter()

    def compute_weight(key: tuple) -> float:
        thresholded = math.copysign(max(abs(z[key]) - learner.l1, 0), z[key])
        return -thresholded / (
            (learner.beta + math.sqrt(n[key])) / learner.alpha + learner.l2
        )

    def compute_logits(vector: dict) -> list[float]:
        return [
            sum(
                value * compute_weight((ngram, class_id))
                for ngram, value in vector.items()
            )
            for class_id in classes
        ]

    for example in order:
        exp_logits = [math.exp(logit) for logit in compute_logits(vectors[example])]
        for (ngram, value), class_id in product(vectors[example].items(), classes):
            key, gradient = (ngram, class_id), value * (
                exp_logits[class_id] / sum(exp_logits) - (class_id == labels[example])
            )
            z[key] += gradient - (
                math.sqrt(n[key] + gradient**2) - math.sqrt(n[key])
            ) / learner.alpha * compute_weight(key)
            n[key] += gradient**2
    return [compute_logits(vector) for vector in vectors]


def entities_by_word(
    words: list[str], given_names: set[str]
) -> list[tuple[str, str] | None]:
    """Return each word's entity type and value, or None if it has none. Words ending in a period are treated as titles."""
    capitalised = [word[0].isupper() and word.isalpha() for word in words] + [False]
    tags = [None]
    for word, is_name, next_is_name in zip(words, capitalised, capitalised[1:]):
        if not is_name:
            tags.append(
                "title" if word.endswith(".") else "identifier" if "." in word else None
            )
        elif next_is_name and (word.lower() in given_names or tags[-1] == "title"):
            tags.append("given")
        elif tags[-1] in ("title", "given"):
            tags.append("family")
        else:
            tags.append(
                "family, second"
                if tags[-1] == "family" and not next_is_name and not word.isupper()
                else None
            )
    entities = [
        tag and tag != "title" and (tag.split(",")[0], word.lower())
        for tag, word in zip(tags[1:], words)
    ]
    entities_by_value = {
        entity[1]: entity for entity in sorted(filter(None, entities), reverse=True)
    }
    return [
        entity or entities_by_value.get(word.lower())
        for entity, word in zip(entities, words)
    ]
