"""Preparation of text corpora for language-model training: privacy, language,
de-duplication, decontamination, tokenisation, licences and chat formatting."""
