"""Brute-force reference implementations of the corpus operators. Documents are (doc_id, text) tuples."""

import hashlib
import math
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def lower(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def runs(words, ngram_size):
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def split_sentence_units(text):
    """Yield lines, split after each sentence of at least 32 characters if at least 32 more remain on the line."""
    for line in re.findall(r"[^\n]*\n|[^\n]+", text):
        start = sentence_start = 0
        for match in re.finditer("[.!?]( *)", line):
            if (
                match[1]
                and match.start() - sentence_start >= 32
                and len(line.rstrip("\n")) - match.end() >= 32
            ):
                yield line[start : match.end()]
                start = match.end()
            sentence_start = match.start() + 1
        yield line[start:]


def letter_bytes(text):
    return len(
        "".join(
            extract_normalized_words(unicodedata.normalize("NFKC", text).casefold())
        ).encode()
    )


def normalize_for_comparison(text):
    folded = unicodedata.normalize("NFKC", text).casefold()
    words = re.findall(
        r"(?:[-a-z0-9$%&*+/<=>^|~]|[^\x00-\x7F]|[.,:!](?=[0-9=]))+", folded
    )
    return " ".join(words) if letter_bytes(text) else ""


def split_inner_sentences(unit):
    """Return the sentences of a multi-sentence unit, or an empty list for any other unit."""
    sentences = re.findall(r"(?s).*?[.!?] +(?=[^ \n])|.+", unit)
    return (
        sentences
        if sum(bool(normalize_for_comparison(sentence)) for sentence in sentences) > 1
        else []
    )


def deduplicate_units(docs):
    """Yield (doc_id, deduplicated text) for each document. IDs must be unique."""
    corpus_counts = Counter(
        normalize_for_comparison(unit)
        for _, text in docs
        for unit in split_sentence_units(text)
    )
    first_doc_by_key = {"": None}
    for doc_id, text in sorted(docs):
        segments = []
        for unit in split_sentence_units(text):
            sentences = split_inner_sentences(unit)
            is_whole = (
                normalize_for_comparison(unit) in first_doc_by_key or not sentences
            )
            for idx, segment in enumerate([unit, *sentences]):
                if is_whole == (idx == 0):
                    segments.append(
                        (
                            segment,
                            is_whole,
                            first_doc_by_key.get(normalize_for_comparison(segment)),
                        )
                    )
                first_doc_by_key.setdefault(normalize_for_comparison(segment), doc_id)

        duplicate_runs, was_same_doc = [[]], None
        for idx, (segment, _, first_doc) in enumerate(segments):
            if first_doc is not None:
                if (
                    first_doc == doc_id
                ) != was_same_doc and idx - 1 not in duplicate_runs[-1]:
                    duplicate_runs.append([])
                duplicate_runs[-1].append(idx)
                was_same_doc = first_doc == doc_id
            elif normalize_for_comparison(segment):
                duplicate_runs.append([])

        doc_counts = Counter(
            normalize_for_comparison(segment)
            for segment, whole, first_doc in segments
            if whole and first_doc is not None
        )
        doc_counts.update(
            [key for key in doc_counts if first_doc_by_key[key] == doc_id]
        )
        retained = [segment for segment, _, _ in segments]
        for run in filter(None, duplicate_runs):
            keys = [normalize_for_comparison(retained[idx]) for idx in run]
            meets_min_length = sum(map(letter_bytes, keys)) >= min(
                20, letter_bytes(text)
            )
            for idx, key in zip(run, keys):
                if meets_min_length or (
                    segments[idx][1]
                    and (corpus_counts[key] >= 10 or doc_counts[key] >= 3)
                ):
                    retained[idx] = ""
        yield doc_id, "".join(retained)


def deduplicate_lines(docs):
    """Yield (doc_id, text) with duplicate lines removed, keeping the first occurrence in the corpus."""
    seen = set()
    for doc_id, text in sorted(docs):
        retained = []
        for line in re.findall(r"[^\n]*\n|[^\n]+", text):
            if (
                not normalize_for_comparison(line)
                or normalize_for_comparison(line) not in seen
            ):
                retained.append(line)
            seen.add(normalize_for_comparison(line))
        yield doc_id, "".join(retained)


def compute_base_statistics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = runs(words, 8)
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def shingles(text, ngram_size=5):
    words = split_on_whitespace(lower(text))
    return set(runs(words, min(ngram_size, len(words)))) if words else set()


def links(shingle_sets, threshold_pct=80):
    """Return the Jaccard similarity of each pair of sets that meets the threshold, keyed by index pair."""
    inverted_index = defaultdict(list)
    for idx, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(idx)
    candidates = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in candidates
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if 100 * similarity >= threshold_pct
    }


def find_connected_components(docs, ngram_size=5, threshold_pct=80):
    shingle_sets = [shingles(text, ngram_size) for _, text in docs]
    components = [{idx} for idx in range(len(docs))]
    for a, b in links(shingle_sets, threshold_pct):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for idx in merged:
                components[idx] = merged
    ids = [doc_id for doc_id, _ in docs]
    min_ids = [
        min((ids[idx] for idx in component if ids[idx] is not None), default=None)
        for component in components
    ]
    return list(zip(ids, map(len, shingle_sets), min_ids))


def find_word_ngram_spans(text, ngram_size):
    words = list(re.finditer(rb"\S+", text)) if ngram_size else []
    return [
        slice(first.start(), last.end())
        for first, last in zip(words, words[ngram_size - 1 :])
    ]


def remove_duplicate_spans(docs, min_bytes=400, passage_words=0):
    """Yield (doc_id, byte length, removed ranges, retained bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    window_hashes = [
        [
            hash(text[start : start + min_bytes])
            for start in range(len(text) - min_bytes + 1)
        ]
        for text in texts
    ]
    hash_counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    passage_counts = Counter(
        text[span]
        for text in texts
        for span in find_word_ngram_spans(text, passage_words)
    )
    for (doc_id, _), text, doc_hashes in zip(docs, texts, window_hashes):
        mask = bytearray(len(text))
        for start, window_hash in enumerate(doc_hashes):
            if hash_counts[window_hash] > 1:
                mask[start : start + min_bytes] = b"x" * min_bytes
        for span in find_word_ngram_spans(text, passage_words):
            if passage_counts[text[span]] > 1:
                mask[span] = b"x" * len(text[span])
        retained = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        yield doc_id, len(text), tuple(
            match.span() for match in re.finditer(b"x+", mask)
        ), retained


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + idx % 2), 10))
            for idx, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_contact_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda m: all(int(octet) <= 255 for octet in m.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_license_matches(text, templates, threshold_pct=80):
    words = extract_normalized_words(text)
    stride = max(len(extract_normalized_words(template.text)) for template in templates)
    template_tokens = [
        extract_normalized_words(template.text) for template in templates
    ]
    template_bigrams = [set(runs(tokens, 2)) for tokens in template_tokens]
    for block_start in range(0, len(words), stride):
        block_bigrams = set(runs(words[block_start : block_start + 2 * stride + 1], 2))
        for idx, (tokens, bigrams) in enumerate(zip(template_tokens, template_bigrams)):
            if 100 * len(bigrams & block_bigrams) >= threshold_pct * len(bigrams):
                exact_matches = [
                    pos
                    for pos in range(block_start, block_start + stride)
                    if words[pos : pos + len(tokens)] == tokens
                ]
                yield block_start, idx, templates[idx].label, len(
                    bigrams & block_bigrams
                ) / len(bigrams), exact_matches


def leaks(docs, items, ngram_size=10):
    """Yield (doc_id, word count, contaminated word positions, matching benchmark item IDs) for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := extract_normalized_words(text):
            for ngram in runs(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = extract_normalized_words(text)
        matched_positions = set()
        matched_items = set()
        for size in sizes:
            for start, ngram in enumerate(runs(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_items |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), tuple(sorted(matched_positions)), tuple(
            sorted(map(str, matched_items - {None}))
        )


def compute_mix_targets(sizes):
    """Allocate 150% of the total size across sources with cycling weights 5, 2 and 1, capping each at 2x its size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[idx % 3] for idx, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            Fraction(3, 2) * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return {
                source: float(target) for source, target in (targets | capped).items()
            }
        capped |= newly_capped


def product_quantize(vectors, scale=4096, parts=8, entries=16, rounds=6):
    """Quantize (ID, components, label) rows. Return the codebooks and (ID, label, code, error) per valid vector."""
    valid_rows = [
        row
        for row in vectors
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    sub_dim = max([1, *(math.ceil(len(vector) / parts) for _, vector, _ in valid_rows)])
    padded = [
        [math.floor(scale * x) for x in vector] + [0] * (parts * sub_dim - len(vector))
        for _, vector, _ in valid_rows
    ]

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((a - b) ** 2 for a, b in zip(subvector, centroid)), idx)
            for idx, centroid in enumerate(codebook)
        )

    codebooks, assignments = [], []
    for start in range(0, parts * sub_dim, sub_dim):
        subvectors = [vector[start : start + sub_dim] for vector in padded]
        codebook = subvectors[:entries]
        for _ in range(rounds):
            clusters = defaultdict(list)
            for subvector in subvectors:
                clusters[find_nearest_centroid(subvector, codebook)[1]].append(
                    subvector
                )
            for idx, cluster in clusters.items():
                codebook[idx] = [
                    sum(column) // len(cluster) for column in zip(*cluster)
                ]
        codebooks.append(codebook)
        assignments.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    return codebooks, [
        (
            vec_id,
            label,
            bytes(idx for _, idx in row_assignments),
            sum(error for error, _ in row_assignments),
        )
        for (vec_id, _, label), row_assignments in zip(valid_rows, zip(*assignments))
    ]


def compute_bm25_scores(docs, queries):
    """Yield the BM25 scores of all documents for each query text."""
    term_freqs = [Counter(extract_normalized_words(text)) for _, text in docs]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    num_nonempty_docs = sum(map(bool, term_freqs))
    total_terms = sum(tf.total() for tf in term_freqs)
    length_norms = [
        75 + 25 * tf.total() * num_nonempty_docs // max(total_terms, 1)
        for tf in term_freqs
    ]
    for query in queries:
        terms = extract_normalized_words(query)
        idfs = [
            math.floor(
                1000 * math.log((2 * num_nonempty_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        ]
        yield [
            sum(
                idf * (10**9 * tf[term] // (1000 * tf[term] + 12 * norm))
                for term, idf in zip(terms, idfs)
            )
            for tf, norm in zip(term_freqs, length_norms)
        ]


def rank_documents(docs, items, top_k=20):
    for (item_id, _), scores in zip(
        items, compute_bm25_scores(docs, [text for _, text in items])
    ):
        hits = [
            (doc_id, score) for (doc_id, _), score in zip(docs, scores) if score > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1))


def bounded_best_fit(sizes, capacity, max_open_bins):
    """Run bounded best-fit bin packing and return the bin loads in closing order."""
    open_loads, closed_loads = [], []
    for size in sizes:
        load = max((load for load in open_loads if load + size <= capacity), default=0)
        if load:
            open_loads.remove(load)
        if load + size == capacity:
            closed_loads.append(capacity)
            continue
        if len(open_loads) == max_open_bins:
            closed_loads.append(max(open_loads))
            open_loads.remove(max(open_loads))
        open_loads.append(load + size)
    return closed_loads + sorted(open_loads, reverse=True)
