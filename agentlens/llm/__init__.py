"""Operators that prepare text for language-model training: filters, de-duplication,
tokenisation and packing over a table of documents. See ``agentlens.llm.jobs``."""
