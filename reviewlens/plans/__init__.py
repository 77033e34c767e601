"""Jobs over a tables folder, written reports, sketches, the classifier and reference SQL."""
