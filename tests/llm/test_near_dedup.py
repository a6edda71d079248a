import numpy as np
from words import edited, prose

from panelkit.llm.near_dedup import bag_signatures, drop_near_duplicates, near_duplicate_groups
from panelkit.llm.shingles import WordHashes, shingles


def overlap(a, b):
    """Weighted Jaccard similarity of two sorted multisets, 1 if both are empty."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    values, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = (np.bincount(x, minlength=len(values)) for x in (where[: len(a)], where[len(a) :]))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


def test_registers_agree_as_often_as_bags_overlap():
    rng, errors = np.random.default_rng(5), []
    for _ in range(80):
        a = np.repeat(rng.integers(0, 2**62, 150).astype(np.uint64), rng.integers(1, 7, 150))
        b = np.where(rng.random(len(a)) < 0.2, rng.integers(0, 2**62, len(a)).astype(np.uint64), a)
        x, y = bag_signatures([a, b])
        errors.append((x == y).mean() - overlap(np.sort(a), np.sort(b)))
    assert abs(np.mean(errors)) < 0.015


def test_groups_match_brute_force(documents):
    texts = {}
    for group in range(12):
        base = prose(group, 150)
        for k in range(group + 1):
            texts[100 * group + k] = edited(base, 100 * group + k, k)
    texts |= {5000: None, 5001: "", 5002: "?!", 5003: "one two", 5004: "one two", 5005: "ha " * 4000, 5006: "ha " * 4001}
    hashes = WordHashes()
    bags = {i: np.sort(shingles(hashes.of(text or ""))) for i, text in texts.items()}
    root = {i: i for i in texts}
    for _ in range(5):  # enough for the chains of this small table
        for a in texts:
            for b in texts:
                if root[a] != root[b] and overlap(bags[a], bags[b]) >= 0.8:
                    root[a] = root[b] = min(root[a], root[b])
    df = documents(texts.items(), id="'clash'", group_id="1", root="2")
    got = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(df).collect()}
    assert got == root
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == set(root.values())


def test_pairs_hidden_among_pages_of_one_template(documents):
    template = prose(1, 130)
    texts = {i: f"{template} {prose(10_000 + i, 35)}" for i in range(2000)}
    texts |= {10_000 + i: edited(texts[i], i, 3) for i in range(0, 2000, 20)}
    got = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(documents(texts.items())).collect()}
    assert got == {i: i % 10_000 for i in texts}


def test_odd_tables(documents):
    assert near_duplicate_groups(documents([])).count() == 0
    df = documents([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b")])
    assert [tuple(r) for r in near_duplicate_groups(df).collect()] == [(3, 3)]
    assert drop_near_duplicates(df).count() == 4


def crowd(pages: int) -> dict[int, str]:
    """Pages 0.78 similar to all others, which share their template; every tenth is 0.81 similar to page 10,000 + its id."""
    template = prose(2, 145)
    own = {i: prose(20_000 + i, 20).split() for i in range(pages)}
    texts = {i: f"{template} {' '.join(words)}" for i, words in own.items()}
    return texts | {10_000 + i: f"{template} {' '.join(own[i][:3])} {prose(40_000 + i, 17)}" for i in range(0, pages, 10)}


def test_barely_similar_pairs_in_a_crowd_are_all_found(documents):
    texts = crowd(600)
    got = {r["doc_id"]: r["group_id"] for r in near_duplicate_groups(documents(texts.items())).collect()}
    assert got == {i: i % 10_000 for i in texts}


def test_dropping_near_duplicates_keeps_one_page_of_each_pair_in_a_crowd(documents):
    kept = drop_near_duplicates(documents(crowd(400).items()))
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(400))
