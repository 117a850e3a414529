-- One prompt per note: the fixed extraction instruction followed by the note text (null text, null prompt).
SELECT note_id, patient_id, 'Abstract the note at the end for a tumour registry. Answer with valid JSON and no prose: a single object whose keys are primary_site, histology, tnm_stage, ajcc_stage, treatments (an array) and biomarkers (an array). What the note leaves open is null, or an empty array.
' || note_text AS prompt
FROM clinical_notes
