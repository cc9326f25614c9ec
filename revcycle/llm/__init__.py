"""Preparing text for language-model training: filtering, de-duplication, decontamination, tokenisation, web
archives and vector search over tables of documents, pages and embeddings.

Every operator takes DataFrames and column names and returns a DataFrame; the function named in each module's
last lines applies it to a folder of tables with production settings."""
