"""SimHash fingerprints, trie links and groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from keygraph.llm.simhash import fingerprint, near_duplicates, trie_links
from tests.llm.rows import ODD_TEXTS, documents


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values, max_bits=2):
    root = list(range(len(values)))

    def find(at):
        while root[at] != at:
            at = root[at]
        return at

    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= max_bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [find(at) for at in range(len(values))]


def test_trie_links_are_all_close_pairs():
    chosen = random.Random(5)
    centres = [chosen.getrandbits(64) for _ in range(8)]
    values = {c ^ (1 << chosen.randrange(64)) ^ (1 << chosen.randrange(64)) for c in centres for _ in range(40)}
    leaves = np.array(sorted(values), np.uint64)
    found = {tuple(sorted(pair)) for a, b in trie_links(leaves, 0, 2) for pair in zip(a.tolist(), b.tolist())}
    ordered = sorted(values)
    assert found == {(a, b) for b in range(len(ordered)) for a in range(b) if (ordered[a] ^ ordered[b]).bit_count() <= 2}


def test_groups_match_brute_force(spark):
    chosen = random.Random(1)
    words = [f"w{number}" for number in range(60)]
    texts = list(ODD_TEXTS)
    for _ in range(30):
        base = [chosen.choice(words) for _ in range(chosen.randint(1, 300))]
        for _ in range(6):
            copy = list(base)
            for _ in range(chosen.randint(0, 2)):
                copy[chosen.randrange(len(copy))] = chosen.choice(words).upper()
            texts.append(chosen.choice([" ", "\n"]).join(copy))
    values = [plain_fingerprint(text) for text in texts]
    assert [fingerprint(text) for text in texts] == values
    rows = {row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in near_duplicates(documents(spark, texts)).collect()}
    assert rows == {at: pair for at, pair in enumerate(zip(values, components(values), strict=True))}
    assert len({component for _, component in rows.values()}) < len(texts) - 60


def test_null_repeated_and_no_rows(spark):
    rows = near_duplicates(documents(spark, ["a", "a", "b", "c"], [None, 9, None, 9])).collect()
    assert sorted((str(row.doc_id), str(row.component_id)) for row in rows) == [("9", "9"), ("9", "9"), ("None", "9"), ("None", "None")]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_rows_without_an_id_link_others_and_a_shared_id_does_not(spark):
    words = [f"w{number}" for number in range(300)]
    middle = " ".join(words)
    near = [" ".join([*words[:at], "other", *words[at + 1 :]]) for at in range(300)]
    bits = {text: fingerprint(text) for text in near if 0 < (fingerprint(text) ^ fingerprint(middle)).bit_count() <= 2}
    a, b = next((a, b) for a in bits for b in bits if (bits[a] ^ bits[b]).bit_count() > 2)
    texts, ids = [a, middle, b, "one text", "another text"], [7, None, 5, 7, 9]
    rows = near_duplicates(documents(spark, texts, ids)).collect()
    found = {row.fingerprint % 2**64: row.component_id for row in rows}
    assert [found[fingerprint(text)] for text in texts] == [5, 5, 5, 7, 9]
