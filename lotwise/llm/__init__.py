"""Preparation of text corpora for language-model training: extraction, filtering, de-duplication,
decontamination, mixing, sharding and scoring, each as a Spark job over whole tables.
"""
