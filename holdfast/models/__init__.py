"""Model families, their data-parallel trainers, model selection and scoring."""
