"""CLI entry point for the corpus queries."""

from rxforge.cli import main
from rxforge.llm import queries

COMMANDS = (
    queries.url_verdicts,
    queries.declared_licenses,
    queries.deduplicated_lines,
    queries.predicted_languages,
    queries.nearest_vectors,
    queries.text_likelihoods,
    queries.near_copy_groups,
    queries.source_mix,
    queries.benchmark_overlaps,
    queries.quality_scores,
)

if __name__ == "__main__":
    main(commands={query.__name__: query for query in COMMANDS})
