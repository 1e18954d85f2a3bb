-- The stream must end at the same matrix as the batch job.
{transition_matrix}
