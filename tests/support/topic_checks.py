"""Reference implementations of the topic model's computations, and model quality metrics."""

from collections import Counter, defaultdict
from itertools import combinations
from statistics import mean

import numpy as np


def reference_em_step(
    bags, term_counts, doc_counts, document_smoothing, topic_smoothing
):
    """Run one EM iteration.

    Return the updated term-topic counts, the updated document-topic counts, and the
    log-likelihood under the input counts.
    """
    topic_totals = sum(term_counts.values()) + topic_smoothing * len(term_counts)
    new_term_counts = {term: 0 * topic_totals for term in term_counts}
    new_doc_counts, log_likelihood = {}, 0.0
    for doc_id, bag in bags.items():
        smoothed_counts = doc_counts.get(doc_id, 0 * topic_totals) + document_smoothing
        for term in bag.keys() & term_counts.keys():
            weights = (
                smoothed_counts * (term_counts[term] + topic_smoothing) / topic_totals
            )
            expected_counts = bag[term] * weights / weights.sum()
            new_term_counts[term] = new_term_counts[term] + expected_counts
            new_doc_counts[doc_id] = new_doc_counts.get(doc_id, 0) + expected_counts
            log_likelihood += bag[term] * np.log(weights.sum() / smoothed_counts.sum())
    return new_term_counts, new_doc_counts, log_likelihood


def to_bags_of_words(count_rows):
    bags = defaultdict(dict)
    for doc_id, term, tf in count_rows:
        bags[doc_id][term] = tf
    return dict(bags)


def compute_topic_cohesion(bags, topic_by_doc):
    """Return the ratio of mean cosine similarity for same-topic document pairs to all pairs."""

    def compute_cosine_sum_and_count(doc_ids):
        vector_sum = Counter()
        for doc_id in doc_ids:
            norm = np.linalg.norm(list(bags[doc_id].values()))
            vector_sum.update({term: tf / norm for term, tf in bags[doc_id].items()})
        n = len(doc_ids)
        return np.array(
            [sum(value**2 for value in vector_sum.values()) - n, n * (n - 1)]
        )

    groups = [
        [doc_id for doc_id in topic_by_doc if topic_by_doc[doc_id] == topic]
        for topic in set(topic_by_doc.values())
    ]
    within = sum(map(compute_cosine_sum_and_count, groups))
    overall = compute_cosine_sum_and_count(list(topic_by_doc))
    return (within[0] / within[1]) / (overall[0] / overall[1])


def compute_cooccurrence_lift(bags, term_lists):
    """Return the ratio of mean document co-occurrence for same-topic to cross-topic term pairs."""
    doc_ids_by_term = defaultdict(set)
    for doc_id, bag in bags.items():
        for term in bag:
            doc_ids_by_term[term].add(doc_id)
    topic_terms = [
        (topic, term) for topic, terms in enumerate(term_lists) for term in terms
    ]
    cooccurrences = defaultdict(list)
    for (topic_a, term_a), (topic_b, term_b) in combinations(topic_terms, 2):
        if term_a != term_b:
            cooccurrences[topic_a == topic_b].append(
                len(doc_ids_by_term[term_a] & doc_ids_by_term[term_b])
            )
    return mean(cooccurrences[True]) / mean(cooccurrences[False])


def merge_keywords(*comma_separated_lists):
    keywords = []
    for term in filter(None, ",".join(comma_separated_lists).split(",")):
        if not any(term in keyword or keyword in term for keyword in keywords):
            keywords.append(term)
    return ",".join(keywords[:8])
