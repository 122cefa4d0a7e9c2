"""Models trained on the documents, the loads table and the ground truth records."""
