"""Command-line interface for the LLM operators: ``python -m citelake.llm JOB --data-dir DIR``."""

from citelake.cli import main
from citelake.llm import (
    chat_windows,
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    quality_rules,
    substring_dedup,
    token_counts,
    token_files,
    url_filter,
)

JOBS = (
    quality_rules.judge_document_quality,
    line_dedup.dedupe_document_lines,
    jaccard_join.group_similar_documents,
    substring_dedup.remove_repeated_passages,
    decontamination.find_benchmark_overlap,
    url_filter.judge_page_urls,
    token_counts.book_token_counts,
    token_files.export_token_files,
    packing.pack_documents,
    chat_windows.format_conversations,
)

if __name__ == "__main__":
    raise SystemExit(main(jobs=JOBS))
