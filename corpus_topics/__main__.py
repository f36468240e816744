"""CLI entry point for ``python -m corpus_topics`` and ``spark-submit``."""

from corpus_topics.cli import main

if __name__ == "__main__":
    main()
