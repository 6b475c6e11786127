"""The command line of the corpus jobs: ``python -m tallyhouse.llm <job> --source DIR --output DIR``."""

import sys

from tallyhouse.cli import main
from tallyhouse.llm import (
    collocations,
    conversation_trie,
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    tokens,
    urls,
    warc,
)

JOBS = {
    job.__name__: job
    for job in (
        urls.page_url_verdicts,
        warc.archive_pages,
        secret_scan.document_secrets,
        quality.document_quality_rules,
        quality.document_quality_scores,
        quality.train_quality_model,
        quality.score_with_quality_model,
        line_dedup.documents_without_repeated_lines,
        near_duplicates.near_duplicate_classes,
        decontamination.benchmark_contamination,
        tokens.document_token_counts,
        tokens.tokenize_documents,
        packing.training_sequences,
        packing.packed_pieces,
        conversation_trie.conversation_prefixes,
        collocations.top_collocations,
    )
}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
