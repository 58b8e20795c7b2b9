"""Plain Python reference implementations of the corpus operators, processing one text or pair at a time."""

import hashlib
import math
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def windows(items, width):
    return [
        tuple(items[start : start + width])
        for start in range(max(len(items) - width, 0) + 1)
        if items
    ]


def contamination(text, benchmark, width=10, slop=0):
    """Return the word count, the contaminated positions and the IDs of the matching benchmark items."""
    doc_terms = terms(text)
    hit_positions = set()
    item_ids = set()
    vocabulary = set(doc_terms)
    for item_id, item_terms in benchmark:
        for window in filter(vocabulary.issuperset, windows(item_terms, width)):
            for start in (
                pos for pos, term in enumerate(doc_terms) if term == window[0]
            ):
                candidates = enumerate(
                    doc_terms[start : start + len(window) + slop], start
                )
                positions = [
                    next((pos for pos, term in candidates if term == target), None)
                    for target in window
                ]
                if None not in positions:
                    hit_positions.update(range(start, positions[-1] + 1))
                    item_ids.add(item_id)
    return (
        len(doc_terms),
        hit_positions,
        sorted(str(item) for item in item_ids - {None}),
    )


def _extract_digits(match):
    return [int(digit) for digit in re.sub("[^0-9]", "", match)]


def _is_valid_card_number(match):
    weighted_digits = [
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(_extract_digits(match)))
    ]
    return (
        16 <= len(weighted_digits) <= 19
        and sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0
    )


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}


def find_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def simhash(text, width=4):
    shingles = windows(words(lower(text)), width)
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def hamming_groups(fingerprints, radius):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance ``radius``."""
    groups = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for first, second in combinations(list(groups), 2):
        if ((first ^ second) % 2**64).bit_count() <= radius and groups[
            first
        ] is not groups[second]:
            merged = groups[first] | groups[second]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def base_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = windows(tokens, 8)
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def jensen_shannon(first, second):
    probabilities = [(a / sum(first), b / sum(second)) for a, b in zip(first, second)]
    return math.sqrt(
        sum(
            p * math.log2(2 * p / (a + b)) / 2
            for a, b in probabilities
            for p in (a, b)
            if p
        )
    )


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def are_near_duplicates(first, second, max_edits=1, unit="word", min_words=5):
    def within_max_edits(tokenize):
        left, right = tokenize(first), tokenize(second)
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    min_len, max_len = sorted((len(words(first)), len(words(second))))
    if unit == "character":
        return within_max_edits(list)
    return (min_len >= min_words and within_max_edits(words)) or (
        max_len < min_words + max_edits and within_max_edits(list)
    )


def find_duplicate_lines(texts, *similarity_args):
    """Return, for each text, the indices of lines that exactly or nearly duplicate an earlier line in the corpus."""
    seen, duplicates = set(), []
    for text in texts:
        duplicates.append([])
        for line_no, line in enumerate((text or "").split("\n")):
            if words(line):
                if line in seen or any(
                    are_near_duplicates(line, seen_line, *similarity_args)
                    for seen_line in seen
                ):
                    duplicates[-1].append(line_no)
                seen.add(line)
    return duplicates


def spark_hash(*numbers):
    """Reproduce Spark's ``xxhash64`` for 64-bit integers."""
    digest = 42
    for number in numbers:
        digest = xxhash.xxh64_intdigest(
            number.to_bytes(8, "little", signed=True), digest
        )
    return digest - (digest >> 63 << 64)


def poisson_pmf(mean, count):
    return math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))


def mixture(rows, rates=None):
    """Poisson-sample rows and return (doc ID, copy number, shuffle key) tuples sorted by shuffle key.

    By default, each source's share is proportional to the square root of its size.
    """
    if rates is None:
        sizes = Counter()
        for row in rows:
            sizes[row["source"]] += len(row["text"] or "") + 1
        scale = sizes.total() / sum(map(math.sqrt, sizes.values()))
        rates = {source: scale / math.sqrt(size) for source, size in sizes.items()}
    copies = []
    for row in rows:
        doc_hash, count = spark_hash(0, row["doc_id"]), 0
        remaining_mass = (doc_hash % 2**64 >> 11) / 2**53
        while (
            remaining_mass := remaining_mass - poisson_pmf(rates[row["source"]], count)
        ) >= 0:
            count += 1
            copies.append((row["doc_id"], count, spark_hash(doc_hash, count)))
    return sorted(copies, key=lambda copy: copy[2])


def toxicity_features(text):
    """Return unhashed feature values for each distinct word, stem, bigram and skip-gram, plus the intercept."""
    tokens = [term.encode() for term in terms(text)]
    features = {("word", term): 1.0 for term in tokens}
    features |= {
        ("stem", term[:size]): 1.5
        for term in tokens
        for size in range(4, 9)
        if len(term) >= size
    }
    features |= {
        (distance, *pair): 0.3
        for distance in (1, 2)
        for pair in zip(tokens, tokens[distance:])
    }
    scale = max((len(features) + 1) / 600, 0.5) ** -0.25
    return {feature: value * scale for feature, value in features.items()} | {
        "intercept": 3.0
    }


def toxicity(text, weights):
    return 1 / (
        1
        + math.exp(
            -sum(
                weights.get(name, 0) * x for name, x in toxicity_features(text).items()
            )
        )
    )


def ftrl_weights(examples, alpha, beta, l1, l2, epochs):
    """Train FTRL-Proximal (McMahan et al., Algorithm 1) on (text, label) pairs, upweighting toxic examples."""
    z, n, weights = Counter(), Counter(), {}
    n_toxic = sum(label for _, label in examples)
    for text, label in examples * epochs:
        error = (toxicity(text, weights) - label) * (
            math.sqrt((len(examples) - n_toxic) / n_toxic) if label else 1
        )
        for name, x in toxicity_features(text).items():
            gradient = error * x
            z[name] += gradient - (
                math.sqrt(n[name] + gradient**2) - math.sqrt(n[name])
            ) / alpha * weights.get(name, 0)
            n[name] += gradient**2
            excess = max(abs(z[name]) - l1, 0)
            weights[name] = -math.copysign(excess, z[name]) / (
                (beta + math.sqrt(n[name])) / alpha + l2
            )
    return {name: weight for name, weight in weights.items() if weight}


def match_url_rule(url, rules):
    """Return the URL's host, path and longest matching rule (None if no rule matches)."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower(host)
    matching_rules = [
        r
        for r in rules
        if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.host + rule.path), default=None),
    )


def host_ranks(links, seeds, damping=0.85):
    """Compute exact trust and distrust scores per host by solving the linear system."""
    host_index = {
        host: index
        for index, host in enumerate(
            {*seeds, *(host for link in links for host in link)}
        )
    }
    adjacency = np.zeros((len(host_index), len(host_index)))
    ranks = []
    for host, target in links:
        adjacency[host_index[host], host_index[target]] = host != target
    for edges, verdict in ((adjacency, "allow"), (adjacency.T, "block")):
        weights = damping * edges / edges.sum(axis=1, keepdims=True).clip(1)
        scores = np.linalg.solve(
            np.eye(len(host_index)) - weights.T,
            [seeds.get(host) == verdict for host in host_index],
        )
        ranks.append(Counter(dict(zip(host_index, scores))))
    return ranks


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def merkle_tree(digests, fanout):
    """Return the Merkle root and each digest's inclusion proof, with one (slot, siblings) pair per level."""
    proofs, level, width = [[] for _ in digests], digests, 1
    while len(level) > 1:
        groups = [
            level[start : start + fanout] for start in range(0, len(level), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, slot = divmod(leaf_index // width, fanout)
            proof.append(
                (slot, groups[group_index][:slot] + groups[group_index][slot + 1 :])
            )
        level, width = [sha256(*group) for group in groups], width * fanout
    return level[0], proofs


def manifest(rows, fanout=8):
    """Return each row with its leaf hash, per-language subtree root, Merkle root and inclusion proof."""
    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf(row))
    )
    groups = [[row for row in sorted_rows if row["lang"] == lang] for lang in langs]
    trees = [merkle_tree([leaf(row) for row in group], fanout) for group in groups]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row, leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def fold(digest, proof):
    for slot, siblings in proof:
        digest = sha256(*siblings[:slot], digest, *siblings[slot:])
    return digest


def extract_letter_runs(text):
    return re.findall("[A-Za-z\u00c0-\u00ff]+", lower(text))


def find_edit_neighbors(counts):
    """Map each word to its neighbors at edit distance 1.

    Enumerates all single edits for short words and uses pairwise comparison for long words.
    """
    alphabet, neighbors = set("".join(counts)), {}
    long_words = [word for word in counts if len(word) >= 100]
    for word in counts:
        if len(word) > 100:
            neighbors[word] = {
                other for other in long_words if _one_edit_apart(word, other)
            }
        else:
            splits = [
                (word[:pos], word[pos + skip :])
                for pos in range(len(word) + 1)
                for skip in (0, 1)
            ]
            candidates = {
                prefix + letter + suffix
                for prefix, suffix in splits
                for letter in ("", *alphabet)
            }
            neighbors[word] = {other for other in candidates if other in counts} - {
                word
            }
    return neighbors


def _one_edit_apart(first, second):
    prefix_len = next(
        (pos for pos, (a, b) in enumerate(zip(first, second)) if a != b),
        min(len(first), len(second)),
    )
    return first != second and any(
        first[prefix_len + a :] == second[prefix_len + b :]
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def spelling_groups(counts, ratio=10):
    neighbors = find_edit_neighbors(counts)
    parents = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = best if best and counts[best] >= ratio * counts[word] else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    ]


def nearest_neighbors(vectors, query_ids, k=5):
    """Map each query ID to its top-k (neighbor ID, cosine similarity) pairs, excluding the query itself."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    neighbors = {}
    for query_id in query_ids:
        query = np.array(vectors[query_id], float)
        scores = (matrix * query).sum(axis=1) / (norms * np.sqrt((query * query).sum()))
        top_k = [
            index
            for index in np.lexsort((ids, -scores))[: k + 1]
            if ids[index] != query_id
        ][:k]
        neighbors[query_id] = list(zip(ids[top_k].tolist(), scores[top_k].tolist()))
    return neighbors
