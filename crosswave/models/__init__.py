"""Statistical models of respondents: raking weights, pay regression, seniority classification and segmentation."""
