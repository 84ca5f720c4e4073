"""Sources: table reading, log corpora, typed ledgers, status files and drop folders."""
