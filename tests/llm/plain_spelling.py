"""Brute-force reference implementation that groups spelling variants by comparing all word pairs."""


def is_near(a, b):
    prefix_len = 0
    while (
        prefix_len < len(a) and prefix_len < len(b) and a[prefix_len] == b[prefix_len]
    ):
        prefix_len += 1
    a, b = a[prefix_len:], b[prefix_len:]
    return a != b and (a[1:] == b[1:] or a[1:] == b or a == b[1:])


def spelling_groups(counts, min_count_ratio=5):
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    most_frequent = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: parent
        for word, parent in most_frequent.items()
        if counts[parent] >= min_count_ratio * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word in sorted(counts)
    ]
