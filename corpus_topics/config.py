"""Configuration for a tagging run, validated on construction before any data is read."""

from __future__ import annotations

from dataclasses import dataclass

from corpus_topics.functions.titles import TITLE_NOISE, TITLE_RULES, TitleRule

OPTIMIZERS = ("em", "online")
DEFAULT_NUM_BUCKETS = 2**18


def _require_positive(settings: object, *field_names: str) -> None:
    for name in field_names:
        value = getattr(settings, name)
        if value is not None and value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


@dataclass(frozen=True)
class TermFilter:
    """Criteria for keeping a word as a term. Stop words are always excluded.

    Attributes:
        min_length: Minimum term length, in code points.
        pos_classes: First letters of the part-of-speech tags to keep. Defaults to nouns and
            adjectives. ``None`` keeps every word, including words missing from the lexicon.
    """

    min_length: int = 2
    pos_classes: tuple[str, ...] | None = ("n", "a")


@dataclass(frozen=True)
class VocabularySettings:
    """Settings for building the topic model's vocabulary.

    Attributes:
        size: Number of most frequent terms to keep. ``None`` keeps all terms.
        min_count: Minimum number of occurrences in the corpus.
    """

    size: int | None = 30_000
    min_count: int = 1

    def __post_init__(self) -> None:
        _require_positive(self, "size", "min_count")


@dataclass(frozen=True)
class Priors:
    """Symmetric Dirichlet priors on the document-topic and topic-term distributions."""

    document: float
    topic: float

    @property
    def document_smoothing(self) -> float:
        """The pseudocount that expectation-maximisation adds to each document-topic count."""
        return self.document - 1

    @property
    def topic_smoothing(self) -> float:
        """The pseudocount that expectation-maximisation adds to each topic-term count."""
        return self.topic - 1


@dataclass(frozen=True)
class TopicSettings:
    """Training settings for latent Dirichlet allocation (LDA).

    Attributes:
        n_topics: Number of topics.
        iterations: Number of passes over the corpus (``em``) or mini-batches (``online``).
        optimizer: ``em`` or ``online``, case-insensitive.
        doc_prior: Document-topic prior. ``None`` uses the optimizer's default; see `priors`.
        topic_prior: Topic-term prior. ``None`` uses the optimizer's default; see `priors`.
        seed: Seed for random initialization.
        checkpoint_dir: Shared directory for training checkpoints. If set, interrupted ``em``
            training resumes from its latest checkpoint.
        checkpoint_interval: Number of iterations between checkpoints.
    """

    n_topics: int = 50
    iterations: int = 20
    optimizer: str = "em"
    doc_prior: float | None = None
    topic_prior: float | None = None
    seed: int = 42
    checkpoint_dir: str | None = None
    checkpoint_interval: int = 50

    def __post_init__(self) -> None:
        if self.optimizer.lower() not in OPTIMIZERS:
            raise ValueError(
                f"optimizer must be one of {OPTIMIZERS}, not {self.optimizer!r}"
            )
        object.__setattr__(self, "optimizer", self.optimizer.lower())
        _require_positive(self, "n_topics", "iterations", "checkpoint_interval")
        lower_bound = 1 if self.optimizer == "em" else 0
        if min(self.priors.document, self.priors.topic) <= lower_bound:
            raise ValueError(
                f"the {self.optimizer} optimizer needs priors above {lower_bound}"
            )

    @property
    def priors(self) -> Priors:
        """The effective priors. Defaults are 50/k + 1 and 1.1 for ``em``, 1/k for ``online``."""
        if self.optimizer == "em":
            default_doc_prior = 50 / self.n_topics + 1
            default_topic_prior = 1.1
        else:
            default_doc_prior = default_topic_prior = 1 / self.n_topics
        return Priors(
            default_doc_prior if self.doc_prior is None else self.doc_prior,
            default_topic_prior if self.topic_prior is None else self.topic_prior,
        )


@dataclass(frozen=True)
class KeywordSettings:
    """Settings for keyword selection.

    Attributes:
        own_terms: Number of candidates from the document itself, ranked by TF-IDF.
        topic_terms: Number of candidates from the document's dominant topic, ranked by weight.
        max_keywords: Maximum number of keywords per document.
        hash_width: Number of hash buckets to score instead of exact terms. This bounds the IDF
            table's size, but a collision can give a document a keyword it does not contain.
        collapse_ties: When a document's own terms tie on score, keep only the last one.
    """

    own_terms: int = 4
    topic_terms: int = 15
    max_keywords: int = 8
    hash_width: int | None = None
    collapse_ties: bool = False

    def __post_init__(self) -> None:
        _require_positive(
            self, "own_terms", "topic_terms", "max_keywords", "hash_width"
        )


@dataclass(frozen=True)
class TitleSettings:
    """Settings for title extraction.

    Attributes:
        rules: Rules in priority order. The first match determines the title.
        noise: Strings to remove from the extracted title, applied in order.
    """

    rules: tuple[TitleRule, ...] = TITLE_RULES
    noise: tuple[str, ...] = TITLE_NOISE


@dataclass(frozen=True)
class TaggingConfig:
    """All settings that determine the output records of a tagging run.

    Attributes:
        keep_untagged: Keep documents that have no vocabulary terms, with a null topic and rate.
        weigh_readings: Use coarse segmentation, which scores overlapping candidate words and
            merges a number with its measure word. The default is forward maximum matching.
        stop_percent: Also drop terms that occur in at least this percentage of documents, and in
            at least two documents. They are removed after segmentation, so do not affect it.
    """

    terms: TermFilter = TermFilter()
    vocabulary: VocabularySettings = VocabularySettings()
    topics: TopicSettings = TopicSettings()
    keywords: KeywordSettings = KeywordSettings()
    keep_untagged: bool = False
    titles: TitleSettings = TitleSettings()
    weigh_readings: bool = False
    stop_percent: int | None = None

    def __post_init__(self) -> None:
        _require_positive(self, "stop_percent")
