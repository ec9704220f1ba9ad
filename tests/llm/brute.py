"""Brute-force reference implementations of the exact operators in plain Python."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product

import numpy as np
from xxhash import xxh64_intdigest


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def near_duplicate_groups(rows, threshold_percent):
    """Return connected components by Jaccard similarity, as lists of row indices. Rows without words are singletons."""
    shingle_sets = [shingles_of(row["text"]) for row in rows]
    inverted_index = defaultdict(list)
    components = [[i] for i in range(len(rows))]
    for i, shingles in enumerate(shingle_sets):
        for j, n_shared in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            is_similar = 100 * n_shared >= threshold_percent * (
                len(shingles) + len(shingle_sets[j]) - n_shared
            )
            if is_similar and components[j] is not components[i]:
                merged = components[j] + components[i]
                for member in merged:
                    components[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)
    return list({id(component): component for component in components}.values())


def near_duplicate_labels(rows, threshold_percent):
    for component in near_duplicate_groups(rows, threshold_percent):
        min_doc_id = min(
            (rows[i]["doc_id"] for i in component if rows[i]["doc_id"] is not None),
            default=None,
        )
        for row in (rows[i] for i in component):
            n_shingles = len(shingles_of(row["text"]))
            yield row | {
                "n_shingles": n_shingles,
                "component_id": min_doc_id,
                "kept": row["doc_id"] == min_doc_id,
            }


def without_repeated_lines(rows, window=3):
    """Deduplicate line windows, keeping the first. Assumes different texts with the same id share no window."""
    seen, results = set(), {}
    for row in sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"])):
        doc_key = row["doc_id"], row["text"]
        if doc_key not in results:
            lines, removed = row["text"].split("\n") if row["text"] else [], set()
            non_blank = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
            for indices in zip(*(non_blank[offset:] for offset in range(window))):
                content = tuple(lines[i] for i in indices)
                if content in seen:
                    removed.update(range(indices[0], indices[-1] + 1))
                seen.add(content)
            text = row["text"] and "\n".join(
                line for i, line in enumerate(lines) if i not in removed
            )
            results[doc_key] = {
                "text": text,
                "n_lines": len(lines),
                "n_removed_lines": len(removed),
            }
        yield row | results[doc_key]


def without_repeated_substrings(rows, min_bytes):
    texts = [(row["text"] or "").encode() for row in rows]
    hash_counts = Counter(
        hash(text[start : start + min_bytes])
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if hash_counts[hash(text[start : start + min_bytes])] > 1:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        removed = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        retained_bytes = b"".join(
            text[run.start() : run.end()] for run in re.finditer(b"\0+", duplicate_mask)
        )
        yield row | {"removed": removed, "kept": retained_bytes}


def flag_shared_ngrams(rows, n):
    """Return whether each row shares a word n-gram with another row."""
    tokenized = [split_words(row["text"]) for row in rows]
    ngram_sets = [
        {hash(tuple(words[start : start + n])) for start in range(len(words) - n + 1)}
        for words in tokenized
    ]
    doc_frequency = Counter(ngram for ngrams in ngram_sets for ngram in ngrams)
    return [any(doc_frequency[ngram] > 1 for ngram in ngrams) for ngrams in ngram_sets]


def leak_overlap(text, question, answer, rules):
    """Check every window and return the fraction of a benchmark item leaked into ``text``, or None if uncontaminated."""
    words, *parts = (
        re.findall(r"[^\W_]+", (value or "").lower())
        for value in (text, question, answer)
    )
    item_length = sum(map(len, parts))
    matches = [set() for _ in words]
    for part_index, part in enumerate(parts):
        n = min(4, len(part))
        for start, i in product(range(len(part) - n + 1), range(len(words))):
            if (
                part
                and words[i] == part[start]
                and words[i : i + n] == part[start : start + n]
            ):
                matches[i].update((part_index, start + offset) for offset in range(n))

    def get_window_matches(window_size):
        return [
            set().union(*matches[start : start + window_size])
            for start in range(len(words))
            if matches[start]
        ]

    def is_leak(matched):
        overlap = max(
            len(matched) / item_length,
            sum(part_index == 0 for part_index, _ in matched) / max(len(parts[0]), 1),
        )
        return overlap >= rules.min_overlap and len(matched) >= min(
            rules.min_words, item_length
        )

    leaks = list(filter(is_leak, get_window_matches(2 * item_length)))
    if leaks or any(
        len(matched) >= rules.sure_words
        for matched in get_window_matches(2 * rules.sure_words)
    ):
        return max(map(len, leaks or get_window_matches(2 * item_length))) / item_length
    return None


def count_clause_abuse(roles):
    """Score a clause's targeted attacks and untargeted insults, using a lookback instead of a state machine."""

    def is_preceded_by(i, role, lookback=4):
        return role in roles[max(i - lookback, 0) : i]

    scores = [0.0, 0.0]
    for i, role in enumerate(roles):
        category, weight = 0, 0
        if role == "insult":
            category, weight = (0, 2) if is_preceded_by(i, "target") else (1, 1)
            weight *= 1.5 if is_preceded_by(i, "intensifier", 1) else 1
        elif (
            role == "doom"
            and is_preceded_by(i, "intent")
            and is_preceded_by(i, "target")
        ):
            weight = 4
        elif (
            role == "target"
            and is_preceded_by(i, "violence", 2)
            and roles[i - 1] != "target"
        ):
            weight = (
                4
                if is_preceded_by(i - 1 - (roles[i - 1] != "violence"), "intent")
                else 2
            )
        markers = [
            prev_role
            for prev_role in roles[max(i - 4, 0) : i]
            if prev_role in ("negation", "pause")
        ]
        scores[category] += weight * (
            markers[-1:] != ["negation"] and "report" not in roles[:i]
        )
    return scores


def count_text_abuse(text, language_seeds, learned_insults):
    """Score a text's targeted attacks and untargeted insults from per-language role seed words and learned insults."""
    stems = tuple(insult[:-1] for insult in learned_insults if insult.endswith("*"))
    seed_lexicons = (
        {word: role for role, words in seeds.items() for word in words.split()}
        for seeds in language_seeds
    )
    lexicons = [
        dict.fromkeys(learned_insults, "insult") | seeds | {",": "pause"}
        for seeds in seed_lexicons
    ]

    def get_role(word, lexicon):
        matches_stem = word[:-1].startswith(stems) and not any(
            word in other for other in lexicons
        )
        return lexicon.get(word, "insult" if matches_stem else "")

    scores = [[0.0, 0.0]]
    for clause in re.split(r"[.!?;\n]", (text or "").lower()):
        words = re.findall(r"[^\W_]+|,", re.sub(r",[\W_]*", ", ", clause))
        role_sequences = [
            [get_role(word, lexicon) for word in words] for lexicon in lexicons
        ]
        if any({"insult", "violence", "doom"} & set(roles) for roles in role_sequences):
            scores.append(
                max(
                    (-roles.count(""), count_clause_abuse(roles))
                    for roles in role_sequences
                )[1]
            )
    return list(map(sum, zip(*scores)))


def mix_targets(rows, weight_cycle, max_epochs=3):
    """Return the available and target word counts for each source."""

    def source_sort_key(row):
        return row["source"] is None, row["source"]

    groups = groupby(sorted(rows, key=source_sort_key), lambda row: row["source"])
    sizes = {
        source: sum(len(split_words(row["text"])) for row in group)
        for source, group in groups
    }
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sizes)
    }
    targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > max_epochs * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, max_epochs * sizes[source]
            )
    return sizes, targets


def mix_shares(rows, weight_cycle):
    """Yield each id and its sampled word count, cycling through each source in hash order until its budget is spent."""

    def hash_sort_key(row):
        digest = 42
        for part in (
            bytes(8),
            row["doc_id"].to_bytes(8, "little", signed=True),
            row["text"].encode(),
        ):
            digest = xxh64_intdigest(part, digest)
        return digest - (digest >> 63 << 64)

    for source, target in mix_targets(rows, weight_cycle)[1].items():
        source_rows = sorted(
            (row for row in rows if row["source"] == source), key=hash_sort_key
        )
        remaining = int(target + 0.5)
        sampled_counts = Counter()
        for row in source_rows * 3:
            n_sampled = min(remaining, len(split_words(row["text"])))
            sampled_counts[row["doc_id"]] += n_sampled
            remaining -= n_sampled
        yield from sampled_counts.items()


def compute_quality_metrics(text, model, byte_classes):
    """Return a text's quality score by binning its features and looking them up in the model's tables."""
    data = text.encode()
    words = [word.encode() for word in split_words(text)]
    byte_counts = [sum(map(data.count, members)) for members in byte_classes]
    word_counts = Counter(words)
    word_stats = [
        sum(len(word) <= 3 for word in words),
        sum(len(word) >= 12 for word in words),
        sum(first == second for first, second in pairwise(words)),
        len(word_counts),
        max(word_counts.values(), default=0),
    ]
    features = [
        *(
            count / max(len(data), 1)
            for count in (*byte_counts, len(data) - sum(byte_counts))
        ),
        *np.log1p([len(words), sum(map(len, words)) / max(len(words), 1)]),
        *(count / max(len(words), 1) for count in word_stats),
    ]
    bins = [
        sum(edge < value for edge in edges)
        for value, edges in zip(features, model.edges)
    ]
    log_odds = sum(
        table[tuple(bins[feature] for feature in term)]
        for term, table in model.tables.items()
    )
    return 1 / (1 + math.exp(-model.intercept - log_odds))


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row, columns):
    return sha256(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in columns
        )
    )


def merkle_tree(nodes, arity):
    """Return the Merkle root and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            i = leaf_index // leaves_per_node
            start = i - i % arity
            proof.append(
                {
                    "before": "".join(nodes[start:i]),
                    "after": "".join(nodes[i + 1 : start + arity]),
                }
            )
        nodes, leaves_per_node = [
            sha256(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ], leaves_per_node * arity
    return nodes and nodes[0], proofs


def manifest_entries(rows, columns, arity=3):
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row["doc_id"] is not None,
            row["doc_id"],
            hash_leaf(row, columns),
        ),
    ):
        rows_by_source[row["source"]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        merkle_tree([hash_leaf(row, columns) for row in rows_by_source[source]], arity)
        for source in sources
    ]
    root, source_proofs = merkle_tree([subroot for subroot, _ in trees], arity)
    for source, (subroot, proofs), source_proof in zip(sources, trees, source_proofs):
        for position, (row, proof) in enumerate(zip(rows_by_source[source], proofs)):
            entry = {
                "doc_id": row["doc_id"],
                "source": source,
                "position": position,
                "leaf": hash_leaf(row, columns),
            }
            yield entry | {
                "subroot": subroot,
                "root": root,
                "witness": proof + source_proof,
            }
