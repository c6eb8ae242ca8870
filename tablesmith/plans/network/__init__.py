"""Co-authorship network analysis: co-author pairs, connected components, PageRank and author disambiguation."""
